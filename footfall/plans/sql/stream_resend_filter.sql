SELECT record_id, arrived_at, msg_key, msg_value
FROM web_log_topic
QUALIFY msg_value IS NULL
     OR coalesce(lag(arrived_at) OVER (PARTITION BY msg_value ORDER BY arrived_at, record_id)
                 < arrived_at - INTERVAL 600 SECOND, true)
