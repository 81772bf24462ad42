SELECT event_id,
       CASE WHEN t = 'purchase' THEN 'checkout'
            WHEN price >= 150000 THEN 'premium'
            WHEN gender = 'F' AND price >= 50000 THEN 'female_mid'
            WHEN gender = 'M' THEN 'male'
            WHEN price < 10000 THEN 'budget'
            ELSE 'unmatched' END AS branch,
       uid, total_price
FROM (SELECT *, @price(total_price) AS price FROM web_log_archive)
