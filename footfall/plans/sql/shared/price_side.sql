CASE WHEN $1 >= 50000 THEN 'above' WHEN $1 < 50000 THEN 'below' END
