SELECT arrived_at::DATE AS arrival_date, signature, count(*) AS events,
       first(record_id ORDER BY arrived_at, record_id) AS example_record_id,
       row_number() OVER (PARTITION BY signature ORDER BY arrival_date) = 1 AS is_new
FROM (
    SELECT record_id, arrived_at, coalesce(string_agg(name || ':' || @kind(value), ',' ORDER BY place), '') AS signature
    FROM topic_events LEFT JOIN record_fields USING (record_id)
    GROUP BY ALL
)
GROUP BY arrival_date, signature
