-- A text as JSON, else NULL. DuckDB alone would let trailing commas, NaN and Infinity pass.
CASE WHEN json_valid($1)
      AND NOT regexp_matches(regexp_replace($1, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
     THEN $1::JSON END
