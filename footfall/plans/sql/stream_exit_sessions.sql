WITH gaps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms, event_id) AS gap FROM admitted_events),
numbered AS (SELECT *, count(*) FILTER (gap >= 101000) OVER (PARTITION BY uid ORDER BY ms, event_id) AS session_no FROM gaps)
SELECT uid, min(real_time) AS started_at, max(real_time) + INTERVAL 101 SECOND AS exit_at, count(*) AS events,
       last(event_id ORDER BY ms, event_id) AS exit_event_id, last(intag ORDER BY ms, event_id) AS exit_page
FROM numbered
GROUP BY uid, session_no
