SELECT record_id, request_id, uid, exit_at
FROM topic_exits
JOIN runs ON arrived_at >= started_at AND (ended_at IS NULL OR exit_at < ended_at)
WHERE job = 'exit'
