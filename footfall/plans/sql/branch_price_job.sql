SELECT record_id, @price_side(price) || '-50000-topic' AS topic, msg_key,
       t_json ->> '$' AS t, intag_json ->> '$' AS intag, time_json ->> '$' AS evt_time,
       uid_json ->> '$' AS uid, gender_json ->> '$' AS gender, price_json ->> '$' AS total_price
FROM typed_events
WHERE price IS NOT NULL
