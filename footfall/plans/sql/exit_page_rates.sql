SELECT intag, count(*) AS events, count(*) FILTER (is_entry) AS entries, count(*) FILTER (is_exit) AS exits,
       count(*) FILTER (is_entry AND is_exit) AS bounces, exits / count(*) AS exit_rate,
       avg(gap_after) FILTER (NOT is_exit) / 1000 AS mean_stay_seconds
FROM session_events
WHERE intag IS NOT NULL
GROUP BY intag
