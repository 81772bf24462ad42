SELECT uid, event_id, event_time,
       floor((epoch_ms(TIMESTAMP '2024-02-24 21:00:00') - epoch_ms(event_time)) / 1000)::BIGINT AS idle_seconds,
       idle_seconds > 100 AS exited
FROM tracked_events
WHERE arrived_at <= TIMESTAMP '2024-02-24 21:00:00'
  AND (next_arrival IS NULL OR next_arrival > TIMESTAMP '2024-02-24 21:00:00')
