SELECT record_id, uid, row_number() OVER arrivals AS version, lag(record_id) OVER arrivals AS replaced_record_id,
       msg_value IS DISTINCT FROM lag(msg_value) OVER arrivals AS changed
FROM topic_events
WHERE uid IS NOT NULL
WINDOW arrivals AS (PARTITION BY uid ORDER BY arrived_at, record_id)
