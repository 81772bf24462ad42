SELECT time_bucket(INTERVAL 10 MINUTE, web_log_topic.arrived_at) AS window_start,
       coalesce(@price_side(price), 'rejected') AS outcome, count(*) AS records, @amount(price) AS amount
FROM web_log_topic LEFT JOIN typed_events USING (record_id)
GROUP BY ALL
