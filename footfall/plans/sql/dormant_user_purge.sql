WITH active AS (
    SELECT uid FROM web_log_archive WHERE arrived_at >= '2024-02-26'
    UNION SELECT uid_json ->> '$' FROM topic_events WHERE arrived_at >= '2024-02-26'
    UNION SELECT uid FROM saved_user_state WHERE exit_pending
),
stores AS (
    SELECT 'web_log_archive' AS store, 'web_log_archive' AS table_name, uid FROM web_log_archive
    UNION ALL SELECT 'landed_rows', table_name, uid FROM landed_rows
    UNION ALL SELECT 'saved_user_state', 'saved_user_state', uid FROM saved_user_state
)
SELECT store, table_name,
       count(*) FILTER (stays) AS rows_kept, count(DISTINCT uid) FILTER (stays) AS users_kept,
       count(*) FILTER (NOT stays) AS rows_erased, count(DISTINCT uid) FILTER (NOT stays) AS users_erased
FROM (SELECT *, uid IS NULL OR EXISTS (FROM active WHERE active.uid = stores.uid) AS stays FROM stores)
GROUP BY ALL
