SELECT uid, min(real_time) AS started_at, max(real_time) AS ended_at, count(*) AS events,
       last(event_id ORDER BY place) AS exit_event_id,
       count(DISTINCT date_trunc('week', arrived_at))::INTEGER AS loads,
       date_trunc('week', max(arrived_at))::DATE AS last_load
FROM session_events
GROUP BY uid, session_no
