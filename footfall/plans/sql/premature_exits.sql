SELECT leaving.event_id, leaving.uid, leaving.exit_at, max(other.event_time) AS active_time,
       CASE WHEN leaving.readable_time IS NULL THEN 'bad_time' ELSE 'late_event' END AS cause
FROM archive_exits AS leaving
JOIN tracked_events AS other
  ON other.uid = leaving.uid
 AND other.event_id <> leaving.event_id
 AND other.arrived_at <= leaving.exit_at
 AND other.event_time <= leaving.exit_at
 AND other.event_time > leaving.exit_at - INTERVAL 101 SECOND
GROUP BY ALL
