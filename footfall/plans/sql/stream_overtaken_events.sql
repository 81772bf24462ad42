SELECT event_id, uid, real_time AS event_time, max(real_time) OVER earlier AS newest_time,
       max(ms) OVER earlier - ms AS behind_ms
FROM timed_events
WHERE real_time <= arrived_at
WINDOW earlier AS (PARTITION BY uid ORDER BY arrived_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > 0
