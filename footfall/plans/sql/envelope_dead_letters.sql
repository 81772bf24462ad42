SELECT message_id, messages.topic,
       CASE WHEN msg_value IS NULL THEN 'no_message'
            WHEN document IS NULL THEN 'malformed'
            WHEN payload IS NULL THEN 'not_envelope'
            WHEN unknown IS NOT NULL THEN 'unknown_type'
            WHEN mismatched IS NOT NULL THEN 'type_mismatch' END AS reason,
       coalesce(unknown, mismatched) AS field_name
FROM messages
LEFT JOIN envelopes USING (message_id)
LEFT JOIN (
    SELECT message_id,
           arg_min(field_name, field_no) FILTER (declared_type NOT IN ('string', 'boolean')) AS unknown,
           arg_min(field_name, field_no) FILTER (@kind(value) NOT IN (declared_type, 'null')) AS mismatched
    FROM declared_fields
    GROUP BY message_id
) USING (message_id)
WHERE reason IS NOT NULL
