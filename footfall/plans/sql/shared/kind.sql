-- The kind of a JSON value.
CASE WHEN json_type($1) = 'VARCHAR' THEN 'string'
     WHEN json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
     ELSE lower(json_type($1)) END
