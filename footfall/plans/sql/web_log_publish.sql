SELECT event_id, NULL::VARCHAR AS msg_key,
       json_object(
           't', event_type,
           'intag', props,
           'evt_time', strftime(ts, '%Y-%m-%d %H:%M:%S.%g'),
           'Uid', user_id::VARCHAR,
           'gender', ['F', 'M', 'U'][(user_id % 3 + 3) % 3 + 1],
           'total_price', TRY_CAST(floor(value * 1000) AS BIGINT)::VARCHAR
       )::VARCHAR AS msg_value
FROM events
