SELECT partition_id, offset_no + 1 AS first_missing, lead(offset_no) OVER offsets - 1 AS last_missing,
       last_missing - offset_no AS missing, arrived_at AS before_at, lead(arrived_at) OVER offsets AS after_at
FROM web_log_topic
WINDOW offsets AS (PARTITION BY partition_id ORDER BY offset_no, arrived_at)
QUALIFY missing > 0
