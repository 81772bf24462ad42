SELECT record_id, reason, partition_id, offset_no, msg_value
FROM web_log_topic JOIN (
    SELECT record_id,
           CASE WHEN msg_value IS NULL THEN 'no_message'
                WHEN document IS NULL THEN 'malformed'
                WHEN json_type(document) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM records
    UNION ALL
    SELECT record_id,
           unnest([CASE WHEN uid IS NULL THEN 'missing_uid' END,
                   CASE WHEN time_text IS NULL THEN 'missing_evt_time' WHEN readable_time IS NULL THEN 'bad_time' END,
                   CASE WHEN gender IS NULL THEN 'missing_gender' END,
                   CASE WHEN price IS NULL THEN 'missing_total_price' END])
    FROM typed_events
) USING (record_id)
WHERE reason IS NOT NULL
