SELECT exit_at::DATE AS exit_date, coalesce(@price_side(price), 'below') AS price_side,
       coalesce(@gender_side(gender), 'other') AS gender_side,
       count(*) AS exits, count(DISTINCT uid) AS users, @amount(price) AS amount
FROM archive_exits
GROUP BY ALL
