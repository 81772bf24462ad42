SELECT arrived_at::DATE AS arrival_date,
       CASE WHEN price_text IS NULL THEN 'missing'
            WHEN number IS NULL THEN 'defaulted'
            WHEN abs(number) > 9223372036854775807 THEN 'clamped'
            WHEN number <> trunc(number) THEN 'truncated'
            WHEN regexp_full_match(price_json::VARCHAR, '"[0-9]+"') THEN 'plain'
            ELSE 'converted' END AS treatment,
       count(*) AS events, min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(price_text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE) AS number
    FROM typed_events
)
GROUP BY ALL
