WITH checked AS (
    SELECT records.arrived_at::DATE AS arrival_date, price, gender,
           CASE WHEN records.msg_value IS NULL THEN 'no_message'
                WHEN records.document IS NULL THEN 'malformed'
                WHEN json_type(records.document) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM records LEFT JOIN typed_events USING (record_id)
),
outcomes AS (
    SELECT arrival_date, 'price_50000' AS rule,
           coalesce(reason, @price_side(price) || '-50000-topic', 'missing_total_price') AS outcome
    FROM checked
    UNION ALL
    SELECT arrival_date, 'gender',
           coalesce(reason, @gender_side(gender) || '-topic', if(gender IS NULL, 'missing_gender', 'dropped'))
    FROM checked
)
SELECT arrival_date, rule, outcome, count(*) AS records FROM outcomes GROUP BY ALL
