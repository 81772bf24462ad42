WITH repair_fields AS (
    SELECT repair_id, record_id, repaired_at, member.key AS name, arg_max(member.value, member.id) AS value
    FROM (SELECT *, @strict_json(msg_value) AS document FROM record_repairs), json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL
),
settling AS (
    SELECT repair_id, record_id,
           any_value(value) FILTER (name = 'Uid') AS uid_json,
           any_value(value) FILTER (name = 'total_price') AS price_json
    FROM repair_fields
    GROUP BY repair_id, record_id, repaired_at
    HAVING price_json IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY repaired_at, repair_id) = 1
),
priced AS (
    SELECT *, @key_text(price_json) AS price_text,
           CASE WHEN price_json::VARCHAR = 'true' THEN 1 ELSE @price(price_text) END AS price
    FROM settling
)
SELECT record_id, msg_key,
       CASE WHEN repair_id IS NOT NULL THEN 'settled'
            WHEN record_id IN (SELECT record_id FROM record_repairs) THEN 'still_bad'
            ELSE 'unrepaired' END AS status,
       repair_id, @price_side(price) || '-50000-topic' AS topic,
       uid_json ->> '$' AS uid, price_json ->> '$' AS total_price
FROM web_log_topic LEFT JOIN priced USING (record_id)
WHERE record_id NOT IN (SELECT record_id FROM topic_events WHERE topic_events.price_json IS NOT NULL)
