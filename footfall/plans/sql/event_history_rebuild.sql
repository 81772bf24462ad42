WITH payloads AS (
    SELECT topic, document -> '$.payload' AS payload
    FROM (SELECT topic, @strict_json(msg_value) AS document FROM envelope_topics)
    WHERE json_type(document, '$.payload') = 'OBJECT'
),
gathered AS (
    SELECT t, intag, evt_time, uid, gender, total_price, 'landed' AS source, table_name FROM landed_rows
    UNION ALL
    SELECT t, intag, evt_time, uid, gender, total_price, 'archive', '' FROM web_log_archive
    UNION ALL
    SELECT t_json ->> '$', intag_json ->> '$', time_json ->> '$', uid_json ->> '$', gender_json ->> '$',
           price_json ->> '$', 'topic', ''
    FROM topic_events
    UNION ALL
    SELECT payload ->> 't', payload ->> 'intag', payload ->> 'evt_time', payload ->> 'Uid', payload ->> 'gender',
           payload ->> 'total_price', 'envelope', topic
    FROM payloads
)
SELECT t, intag, evt_time, uid, gender, total_price, @real_time(evt_time)::DATE AS event_date,
       list_sort(list(DISTINCT source)) AS sources, count(*) AS copies,
       bool_or(table_name = 'exit-event-topic') AS was_exit
FROM gathered
WHERE uid IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
