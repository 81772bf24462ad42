WITH latest AS (
    SELECT request_id, ended_at, uid, record_id, exit_at AS due_at
    FROM tracked_records JOIN runs ON arrived_at >= started_at AND arrived_at < ended_at
    WHERE job = 'exit'
    QUALIFY row_number() OVER (PARTITION BY request_id, uid ORDER BY arrived_at DESC, record_id DESC) = 1
)
SELECT * FROM latest WHERE due_at >= ended_at
