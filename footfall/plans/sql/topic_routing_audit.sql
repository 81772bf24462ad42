WITH payloads AS (
    SELECT message_id,
           any_value(@key_text(value)) FILTER (field_name = 'Uid') AS uid,
           any_value(@key_text(value)) FILTER (field_name = 'gender') AS gender,
           any_value(if(value::VARCHAR = 'true', '1', @key_text(value))) FILTER (field_name = 'total_price') AS price_text
    FROM envelopes LEFT JOIN payload_fields USING (message_id)
    GROUP BY message_id
),
verdicts AS (
    SELECT messages.message_id, topic,
           TRY_CAST(regexp_extract(topic, '^(above|below)-([+-]?[0-9]+)-topic$', 2) AS BIGINT) AS threshold,
           CASE WHEN payloads.message_id IS NULL THEN 'not_envelope'
                WHEN threshold IS NOT NULL
                THEN if((@price(price_text) >= threshold) = (topic LIKE 'above%'), 'correct', 'misrouted')
                WHEN topic = 'female-topic' THEN if(gender = 'F', 'correct', 'misrouted')
                WHEN topic = 'male-topic' THEN if(gender = 'M', 'correct', 'misrouted')
                WHEN topic = 'exit-event-topic' THEN if(uid = msg_key, 'correct', 'misrouted')
                ELSE 'unknown_topic' END AS verdict
    FROM messages LEFT JOIN payloads ON messages.message_id = payloads.message_id
)
SELECT topic, verdict, count(*) AS messages, min(message_id) AS example_message_id FROM verdicts GROUP BY ALL
