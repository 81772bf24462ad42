SELECT table_name,
       CASE WHEN regexp_matches(evt_time, '^\d{4}-\d\d-\d\d') THEN evt_time[:10] ELSE 'unknown' END AS event_day,
       count(*) FILTER (is_sent) AS sent,
       count(*) FILTER (is_landed) AS landed,
       count(*) FILTER (is_sent AND is_landed) AS matched,
       count(*) FILTER (NOT is_landed) AS missing,
       count(*) FILTER (NOT is_sent) AS surplus
FROM (
    -- The n-th sent copy of an identity is paired with its n-th landed copy.
    SELECT table_name, uid, evt_time, copy_no, bool_or(side = 'sent') AS is_sent, bool_or(side = 'landed') AS is_landed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY side, table_name, uid, evt_time) AS copy_no
        FROM (SELECT 'sent' AS side, table_name, uid, evt_time FROM sent_rows
              UNION ALL
              SELECT 'landed', table_name, uid, evt_time FROM landed_rows)
    )
    GROUP BY ALL
)
GROUP BY ALL
