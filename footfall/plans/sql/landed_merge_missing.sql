SELECT *, false AS inserted FROM landed_rows
UNION ALL
SELECT *, true FROM (SELECT * EXCLUDE (message_id) FROM sent_rows EXCEPT SELECT * FROM landed_rows)
