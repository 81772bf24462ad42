-- A JSON value as a key: JSON null is 'null' and a container is empty.
CASE WHEN json_type($1) IN ('ARRAY', 'OBJECT') THEN '' WHEN json_type($1) = 'NULL' THEN 'null' ELSE $1 ->> '$' END
