SELECT threshold,
       coalesce(sum(above), 0)::BIGINT AS above_events,
       coalesce(sum(below), 0)::BIGINT AS below_events,
       count(uid) FILTER (above > 0) AS above_users,
       count(uid) FILTER (below > 0) AS below_users,
       count(uid) FILTER (above > 0 AND below > 0) AS both_users
FROM (
    SELECT threshold, uid, count(*) FILTER (price >= threshold) AS above, count(*) FILTER (price < threshold) AS below
    FROM generate_series(1000, 200000, 1000) AS candidates(threshold)
    LEFT JOIN archive ON price IS NOT NULL
    GROUP BY ALL
)
GROUP BY threshold
