SELECT *, count(*) AS copies FROM landed_rows GROUP BY ALL
