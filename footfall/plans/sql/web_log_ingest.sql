SELECT record_id, arrived_at::DATE AS arrival_date, @key_text(t_json) AS t, @key_text(intag_json) AS intag,
       uid, gender, event_time, price, coalesce(names, []) AS extra_fields
FROM typed_events
LEFT JOIN (
    SELECT record_id, list(name ORDER BY place) AS names
    FROM record_fields
    WHERE name NOT IN ('t', 'intag', 'evt_time', 'Uid', 'gender', 'total_price')
    GROUP BY record_id
) USING (record_id)
