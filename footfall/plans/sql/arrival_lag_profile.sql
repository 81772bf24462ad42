SELECT arrival_date, count(*) AS events, count(*) - count(lag_ms) AS unreadable,
       count(*) FILTER (lag_ms < 0) AS ahead, count(*) FILTER (lag_ms >= 101000) AS stale,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(50 * count(lag_ms) + 99) // 100] AS p50_ms,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(95 * count(lag_ms) + 99) // 100] AS p95_ms,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(99 * count(lag_ms) + 99) // 100] AS p99_ms,
       max(lag_ms) AS max_ms
FROM (SELECT arrived_at::DATE AS arrival_date, epoch_us(arrived_at) // 1000 - epoch_ms(real_time) AS lag_ms FROM archive)
GROUP BY arrival_date
