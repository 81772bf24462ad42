WITH limits AS (SELECT unnest([30, 60, 100, 300, 600, 1800, 21600]) AS limit_seconds),
numbered AS (
    SELECT *, count(*) FILTER (gap_before >= (limit_seconds + 1) * 1000)
                  OVER (PARTITION BY limit_seconds, uid ORDER BY place) AS session_no
    FROM (SELECT *, unnest((SELECT list(limit_seconds) FROM limits)) AS limit_seconds FROM ordered_events)
),
visits AS (
    SELECT limit_seconds, count(*) AS events, max(ms) - min(ms) AS length_ms, last(gap_after ORDER BY place) AS absence
    FROM numbered
    GROUP BY limit_seconds, uid, session_no
)
SELECT limit_seconds, count(events) AS sessions, count(*) FILTER (events = 1) AS single_event_sessions,
       avg(length_ms) / 1000 AS mean_seconds, coalesce(max(events), 0) AS max_events,
       count(*) FILTER (absence <= 2000 * limit_seconds) AS quick_returns
FROM limits LEFT JOIN visits USING (limit_seconds)
GROUP BY limit_seconds
