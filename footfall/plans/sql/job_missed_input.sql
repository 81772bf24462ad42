WITH calls AS (
    SELECT request_id, requested_at, endpoint,
           split_part(endpoint, '/', 2) AS job,
           request_id IN (SELECT request_id FROM runs
                          WHERE runs.job = 'exit' OR criterion = 'gender' OR threshold IS NOT NULL) AS runs_after
    FROM job_requests
    WHERE endpoint IN ('/branch/start', '/branch/stop', '/exit/start', '/exit/stop')
),
pauses AS (
    SELECT request_id, job,
           if(endpoint LIKE '%/start', 'invalid_start', 'stop') AS cause,
           requested_at AS started_at,
           min(requested_at) FILTER (runs_after) OVER backwards AS ended_at
    FROM calls
    WINDOW backwards AS (PARTITION BY job ORDER BY requested_at DESC, request_id DESC)
    QUALIFY NOT runs_after AND lead(runs_after) OVER backwards
)
SELECT *,
       (SELECT count(*) FROM web_log_topic
        WHERE arrived_at >= started_at AND (ended_at IS NULL OR arrived_at < ended_at)) AS records
FROM pauses
