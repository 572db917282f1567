-- Two-year Telco Card retention by acquisition week (weeks start on Sunday).
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
kept AS (
    SELECT t.customer_id,
           CAST(t.transaction_time AS DATE) - CAST(dayofweek(t.transaction_time) AS INTEGER) AS week_start
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category = 'Telco Card' AND t.customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(week_start) AS cohort_week FROM kept GROUP BY 1),
cells AS (
    SELECT k.customer_id, f.cohort_week,
           CAST(date_diff('day', f.cohort_week, k.week_start) // 7 AS INTEGER) AS subsequent_week
    FROM kept AS k JOIN firsts AS f ON k.customer_id = f.customer_id
),
counts AS (
    SELECT cohort_week, subsequent_week, count(DISTINCT customer_id) AS retained_users FROM cells GROUP BY 1, 2
),
sized AS (
    SELECT *, first_value(retained_users) OVER (PARTITION BY cohort_week ORDER BY subsequent_week) AS original_users
    FROM counts
)
SELECT cohort_week, subsequent_week, retained_users, original_users,
       CASE WHEN (original_users) IS NULL OR (original_users) = 0 THEN NULL ELSE format('{:,.2f}%', (sign(retained_users) * ((abs(retained_users) * 20000 + (original_users)) // (2 * (original_users))))::DOUBLE / 100) END AS pct_retained_users
FROM sized
