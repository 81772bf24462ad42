-- A time in the senders' format whose day may overshoot its month, else NULL.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-(0[1-9]|[12]\d|3[01]) ([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}') AND $1 >= '0001'
     THEN coalesce(TRY_CAST($1 AS TIMESTAMP),
                   TRY_CAST($1[:8] || '30' || $1[11:] AS TIMESTAMP),
                   TRY_CAST($1[:8] || '29' || $1[11:] AS TIMESTAMP),
                   TRY_CAST($1[:8] || '28' || $1[11:] AS TIMESTAMP)) END
