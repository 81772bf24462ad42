SELECT coalesce(day, 'all') AS arrival_day, coalesce(by_price, 'all') AS price_side, coalesce(by_gender, 'all') AS gender_side,
       count(*) AS events, count(DISTINCT uid) AS users, @amount(price) AS amount
FROM (
    SELECT uid, price,
           strftime(arrived_at, '%Y-%m-%d') AS day,
           coalesce(@price_side(price), 'missing') AS by_price,
           CASE WHEN gender IS NULL THEN 'missing' ELSE coalesce(@gender_side(gender), 'dropped') END AS by_gender
    FROM archive
)
GROUP BY CUBE (day, by_price, by_gender)
