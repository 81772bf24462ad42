WITH visits AS (
    SELECT coalesce(first(@gender_side(gender) ORDER BY place), 'other') AS gender_side,
           string_agg(list_position(['view', 'click', 'cart', 'purchase'], t), '' ORDER BY place) AS steps,
           CASE WHEN steps LIKE '%1%2%3%4%' THEN 4 WHEN steps LIKE '%1%2%3%' THEN 3
                WHEN steps LIKE '%1%2%' THEN 2 WHEN steps LIKE '%1%' THEN 1 END AS depth
    FROM session_events
    GROUP BY uid, session_no
),
grid AS (SELECT gender_side, unnest([1, 2, 3, 4]) AS step_no FROM (SELECT unnest(['female', 'male', 'other']) AS gender_side))
SELECT gender_side, step_no, ['view', 'click', 'cart', 'purchase'][step_no] AS step_name,
       count(*) FILTER (depth >= step_no) AS reached, count(*) FILTER (depth = step_no) AS left_here,
       reached / nullif(count(depth), 0) AS conversion
FROM grid LEFT JOIN visits USING (gender_side)
GROUP BY gender_side, step_no
