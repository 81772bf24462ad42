SELECT real_time::DATE AS exit_date, coalesce(t, '') AS last_type, count(*) AS exits,
       count(*) FILTER (gap_after <= 600000) AS back_10_minutes,
       count(*) FILTER (gap_after <= 3600000) AS back_1_hour,
       count(*) FILTER (gap_after <= 86400000) AS back_1_day,
       count(*) - count(gap_after) AS never_back,
       list(gap_after ORDER BY gap_after NULLS LAST)[(count(gap_after) + 1) // 2] AS median_absence_ms
FROM session_events
WHERE is_exit
GROUP BY ALL
