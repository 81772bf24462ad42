SELECT side || '-80000-topic' AS table_name, old.table_name AS old_table, side <> old.table_name[:5] AS changed_side,
       t, intag, evt_time, uid, gender, total_price
FROM (SELECT *, CASE WHEN @price(total_price) >= 80000 THEN 'above' ELSE 'below' END AS side FROM landed_rows) AS old
WHERE regexp_full_match(old.table_name, '(above|below)-[+-]?[0-9]+-topic')
