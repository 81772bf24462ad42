SELECT record_id, @gender_side(topic_events.gender) || '-topic' AS topic, msg_key,
       t_json ->> '$' AS t, intag_json ->> '$' AS intag, time_json ->> '$' AS evt_time,
       uid_json ->> '$' AS uid, gender, price_json ->> '$' AS total_price
FROM topic_events
WHERE gender IN ('F', 'M')
