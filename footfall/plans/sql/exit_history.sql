SELECT event_id, uid, event_time, exit_at, row_number() OVER (PARTITION BY uid ORDER BY exit_at) AS exit_no,
       intag, total_price
FROM archive_exits
