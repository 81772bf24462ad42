SELECT uid, session_no, min(real_time) AS started_at, max(real_time) AS ended_at,
       count(*) AS events, count(DISTINCT intag) AS pages,
       first(intag ORDER BY place) AS entry_page, last(intag ORDER BY place) AS exit_page,
       last(event_id ORDER BY place) AS exit_event_id
FROM session_events
GROUP BY ALL
