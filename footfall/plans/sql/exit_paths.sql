WITH changes AS (
    SELECT * FROM session_events WHERE intag IS NOT NULL
    QUALIFY intag IS DISTINCT FROM lag(intag) OVER (PARTITION BY uid, session_no ORDER BY place)
),
paths AS (
    SELECT trail[-3] AS page_1, trail[-2] AS page_2, trail[-1] AS exit_page, count(*) AS sessions, count(DISTINCT uid) AS users
    FROM (SELECT uid, list(intag ORDER BY place) AS trail FROM changes GROUP BY uid, session_no)
    WHERE len(trail) >= 3
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sessions DESC, page_1, page_2, exit_page))::INTEGER AS path_rank, *
FROM paths
QUALIFY path_rank <= 100
