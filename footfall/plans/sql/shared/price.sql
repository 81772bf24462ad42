-- The lenient reading of a price text.
CASE WHEN regexp_full_match($1, '[ \t\n\v\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\v\f\r]*')
     THEN least(9223372036854775807, greatest(-9223372036854775808, coalesce(
              TRY_CAST(regexp_extract($1, '^[^.0-9+-]*([+-]?[0-9]+)[^eE]*$', 1) AS HUGEINT),
              trunc(least(1e19, greatest(-1e19, regexp_extract($1, '[.0-9eE+-]+')::DOUBLE)))::HUGEINT)))::BIGINT
     WHEN $1 IS NOT NULL THEN 0 END
