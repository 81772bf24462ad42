SELECT tick, count(*) FILTER (NOT is_exit) AS arrivals, count(*) FILTER (is_exit) AS exits,
       (SELECT count(*) FROM tracked_events WHERE arrived_at <= tick AND tick < least(exit_at, next_arrival)) AS tracked
FROM (
    SELECT @tick(arrived_at) AS tick, false AS is_exit FROM tracked_events
    UNION ALL
    SELECT exit_at, true FROM archive_exits
)
GROUP BY tick
