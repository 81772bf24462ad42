SELECT time_bucket(INTERVAL 5 MINUTE, real_time) - to_minutes(back) AS window_start, @gender_side(gender) AS gender_side,
       count(DISTINCT uid) AS users, count(*) AS events
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM admitted_events)
WHERE gender IN ('F', 'M')
GROUP BY ALL
