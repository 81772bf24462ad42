-- The time that a text names in exactly the senders' format, else NULL.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}') AND $1 >= '0001'
     THEN TRY_CAST($1 AS TIMESTAMP) END
