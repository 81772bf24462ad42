WITH activity AS (
    SELECT uid,
           date_trunc('week', arrived_at)::DATE AS week,
           first_value(date_trunc('week', arrived_at)::DATE) OVER arrivals AS cohort_week,
           first_value(coalesce(@price_side(price), 'missing')) OVER arrivals AS price_side
    FROM archive
    WHERE uid IS NOT NULL
    WINDOW arrivals AS (PARTITION BY uid ORDER BY arrived_at, event_id)
),
cohorts AS (SELECT cohort_week, price_side, count(DISTINCT uid) AS cohort_users FROM activity GROUP BY ALL)
SELECT cohort_week, price_side, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(DISTINCT uid) AS active_users, count(DISTINCT uid) / cohort_users AS retention
FROM activity JOIN cohorts USING (cohort_week, price_side)
GROUP BY cohort_week, price_side, weeks_later, cohort_users
