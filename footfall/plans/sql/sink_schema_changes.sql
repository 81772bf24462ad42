SELECT topic AS table_name, lower(field_name) AS column_name,
       CASE WHEN has_table THEN 'add_column' ELSE 'create_table' END AS change_kind,
       CASE list(DISTINCT declared_type) FILTER (declared_type <> 'null')
            WHEN ['number'] THEN 'double' WHEN ['boolean'] THEN 'boolean' ELSE 'string' END AS column_type,
       count(DISTINCT message_id) AS messages,
       first(message_id ORDER BY arrived_at, message_id) AS first_message_id
FROM (SELECT *, topic IN (SELECT table_name FROM landed_rows) AS has_table FROM declared_fields)
WHERE NOT has_table OR lower(field_name) NOT IN ('t', 'intag', 'evt_time', 'uid', 'gender', 'total_price')
GROUP BY topic, lower(field_name), has_table
