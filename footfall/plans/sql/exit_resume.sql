WITH saved AS (
    SELECT uid,
           (SELECT arg_max(value, id) ->> '$' FROM json_each(@strict_json(msg_value)) WHERE key = 'evt_time') AS time_text
    FROM saved_user_state
    WHERE exit_pending
),
everything AS (
    SELECT uid, coalesce(@clamped_time(time_text), TIMESTAMP '1970-01-01') AS event_time FROM saved
    UNION ALL BY NAME
    SELECT uid, event_time, arrived_at, record_id FROM tracked_records
),
tracked AS (
    SELECT *,
           greatest(TIMESTAMP '2024-03-04', arrived_at, event_time + INTERVAL 101 SECOND) AS due_at,
           @tick(due_at) AS exit_at,
           lead(arrived_at) OVER (PARTITION BY uid ORDER BY arrived_at NULLS FIRST, record_id) AS next_arrival
    FROM everything
)
SELECT uid, exit_at, event_time, record_id FROM tracked WHERE next_arrival IS NULL OR next_arrival > exit_at
