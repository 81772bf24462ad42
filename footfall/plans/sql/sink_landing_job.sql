WITH deliveries AS (SELECT message_id, topic FROM envelope_topics SEMI JOIN envelopes USING (message_id)),
cells AS (
    SELECT table_name, column_name, cell
    FROM landed_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (t, intag, evt_time, uid, gender, total_price))
    UNION ALL
    SELECT topic, column_name, cell
    FROM deliveries JOIN (
        SELECT message_id, lower(field_name) AS column_name, last(value ->> '$' ORDER BY field_no) AS cell
        FROM declared_fields GROUP BY ALL
    ) USING (message_id)
),
sizes AS (
    SELECT table_name, count(*) AS row_count
    FROM (SELECT table_name FROM landed_rows UNION ALL SELECT topic FROM deliveries)
    GROUP BY table_name
)
SELECT table_name, column_name, 'string' AS column_type, row_count, count(cell) AS filled_count
FROM cells JOIN sizes USING (table_name)
GROUP BY ALL
