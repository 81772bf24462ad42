WITH valid_runs AS (
    SELECT *, lead(started_at) OVER (ORDER BY started_at, request_id) AS resumed_at
    FROM runs
    WHERE job = 'branch' AND (criterion = 'gender' OR threshold IS NOT NULL)
)
SELECT record_id, ending_request_id AS request_id,
       CASE WHEN criterion = 'gender' THEN @gender_side(gender) || '-topic'
            WHEN price >= threshold THEN 'above-' || criterion_value || '-topic'
            WHEN price < threshold THEN 'below-' || criterion_value || '-topic' END AS topic
FROM typed_events
JOIN valid_runs ON arrived_at >= ended_at AND (resumed_at IS NULL OR arrived_at < resumed_at)
WHERE topic IS NOT NULL
