SELECT uid, record_id, arrived_at, msg_value, count(*) OVER (PARTITION BY uid) AS events
FROM topic_events
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY arrived_at DESC, record_id DESC) = 1
