SELECT record_id, request_id,
       CASE WHEN criterion = 'gender' THEN @gender_side(gender) || '-topic'
            WHEN price >= threshold THEN 'above-' || criterion_value || '-topic'
            WHEN price < threshold THEN 'below-' || criterion_value || '-topic' END AS topic
FROM typed_events
JOIN runs ON arrived_at >= started_at AND (ended_at IS NULL OR arrived_at < ended_at)
WHERE job = 'branch' AND topic IS NOT NULL
