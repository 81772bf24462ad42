WITH
-- The input topic: records, the fields of those that hold an object, and the six known fields as JSON.
records AS (SELECT *, @strict_json(msg_value) AS document FROM web_log_topic),
record_fields AS (
    SELECT record_id, member.key AS name, min(member.id) AS place, arg_max(member.value, member.id) AS value
    FROM records, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL
),
topic_events AS (
    SELECT records.*, known.* EXCLUDE (record_id),
           @key_text(uid_json) AS uid,
           @key_text(time_json) AS time_text,
           @key_text(price_json) AS price_text,
           @key_text(gender_json) AS gender
    FROM records LEFT JOIN (
        SELECT record_id,
               any_value(value) FILTER (name = 't') AS t_json,
               any_value(value) FILTER (name = 'intag') AS intag_json,
               any_value(value) FILTER (name = 'evt_time') AS time_json,
               any_value(value) FILTER (name = 'Uid') AS uid_json,
               any_value(value) FILTER (name = 'gender') AS gender_json,
               any_value(value) FILTER (name = 'total_price') AS price_json
        FROM record_fields GROUP BY record_id
    ) AS known USING (record_id)
    WHERE json_type(document) = 'OBJECT'
),
typed_events AS (
    SELECT *,
           @clamped_time(time_text) AS readable_time,
           CASE WHEN time_text IS NOT NULL THEN coalesce(readable_time, TIMESTAMP '1970-01-01') END AS event_time,
           CASE WHEN price_json::VARCHAR = 'true' THEN 1 ELSE @price(price_text) END AS price
    FROM topic_events
),
-- Every event that the exit job tracks, with the tick at which it is due and its user's next arrival.
tracked_records AS (
    SELECT *,
           greatest(arrived_at, event_time + INTERVAL 101 SECOND) AS due_at,
           @tick(due_at) AS exit_at,
           lead(arrived_at) OVER (PARTITION BY uid ORDER BY arrived_at, record_id) AS next_arrival
    FROM typed_events
    WHERE uid IS NOT NULL AND event_time IS NOT NULL
),
topic_exits AS (SELECT * FROM tracked_records WHERE next_arrival IS NULL OR next_arrival > exit_at),

-- Start calls, each with the end of its run.
runs AS (
    SELECT request_id, criterion, criterion_value,
           split_part(endpoint, '/', 2) AS job,
           requested_at AS started_at,
           lead(requested_at) OVER later AS ended_at,
           lead(endpoint) OVER later AS ended_by,
           lead(request_id) OVER later AS ending_request_id,
           CASE WHEN criterion = 'price' AND regexp_full_match(criterion_value, '[+-]?[0-9]+')
                THEN TRY_CAST(criterion_value AS BIGINT) END AS threshold
    FROM job_requests
    WHERE endpoint IN ('/branch/start', '/branch/stop', '/exit/start', '/exit/stop')
    WINDOW later AS (PARTITION BY split_part(endpoint, '/', 2) ORDER BY requested_at, request_id)
    QUALIFY endpoint LIKE '%/start'
),

-- The output topics: distinct messages, those that are envelopes, and their declared fields.
messages AS (SELECT *, @strict_json(msg_value) AS document FROM (SELECT DISTINCT * FROM envelope_topics)),
envelopes AS (
    SELECT message_id, topic, arrived_at, document -> '$.payload' AS payload, document -> '$.schema.fields[*]' AS entries
    FROM messages
    WHERE json_type(document, '$.payload') = 'OBJECT'
      AND json_type(document, '$.schema.fields') = 'ARRAY'
      AND len(list_filter(entries, lambda e: json_type(e, '$.field') = 'VARCHAR' AND json_type(e, '$.type') = 'VARCHAR'))
          = len(entries)
),
payload_fields AS (
    SELECT message_id, member.key AS field_name, arg_max(member.value, member.id) AS value
    FROM envelopes, json_each(payload) AS member
    GROUP BY ALL
),
declared_fields AS (
    SELECT * FROM (
        SELECT message_id, topic, arrived_at, (place - 1)::INTEGER AS field_no,
               entry ->> 'field' AS field_name, entry ->> 'type' AS declared_type
        FROM envelopes, unnest(entries) WITH ORDINALITY AS listed(entry, place)
    ) LEFT JOIN payload_fields USING (message_id, field_name)
),
sent_rows AS (
    SELECT message_id, topic AS table_name,
           any_value(value ->> '$') FILTER (field_name = 't') AS t,
           any_value(value ->> '$') FILTER (field_name = 'intag') AS intag,
           any_value(value ->> '$') FILTER (field_name = 'evt_time') AS evt_time,
           any_value(value ->> '$') FILTER (field_name = 'Uid') AS uid,
           any_value(value ->> '$') FILTER (field_name = 'gender') AS gender,
           any_value(value ->> '$') FILTER (field_name = 'total_price') AS total_price
    FROM envelopes LEFT JOIN payload_fields USING (message_id)
    GROUP BY ALL
),

-- The archive: its distinct events, their exits by arrival, and their sessions by event time.
archive AS (
    SELECT *, @price(total_price) AS price, @real_time(evt_time) AS real_time
    FROM (SELECT DISTINCT * FROM web_log_archive)
),
tracked_events AS (
    SELECT *,
           @clamped_time(evt_time) AS readable_time,
           coalesce(readable_time, TIMESTAMP '1970-01-01') AS event_time,
           greatest(arrived_at, event_time + INTERVAL 101 SECOND) AS due_at,
           @tick(due_at) AS exit_at,
           lead(arrived_at) OVER (PARTITION BY uid ORDER BY arrived_at, event_id) AS next_arrival
    FROM archive
    WHERE uid IS NOT NULL AND evt_time IS NOT NULL
),
archive_exits AS (SELECT * FROM tracked_events WHERE next_arrival IS NULL OR next_arrival > exit_at),
timed_events AS (SELECT *, epoch_ms(real_time) AS ms FROM archive WHERE uid IS NOT NULL AND real_time IS NOT NULL),
admitted_events AS (SELECT * FROM timed_events WHERE arrived_at BETWEEN real_time AND real_time + INTERVAL 600 SECOND),
ordered_events AS (
    SELECT *, row_number() OVER visit AS place, ms - lag(ms) OVER visit AS gap_before, lead(ms) OVER visit - ms AS gap_after
    FROM timed_events
    WINDOW visit AS (PARTITION BY uid ORDER BY ms, event_id)
),
session_events AS (
    SELECT *,
           coalesce(gap_before >= 101000, true) AS is_entry,
           coalesce(gap_after >= 101000, true) AS is_exit,
           count(*) FILTER (is_entry) OVER (PARTITION BY uid ORDER BY place) AS session_no
    FROM ordered_events
)
