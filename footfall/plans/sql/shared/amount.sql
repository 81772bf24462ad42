coalesce(sum($1) FILTER ($1 BETWEEN 1000 AND 200000), 0)::BIGINT
