-- Two-year Telco Card retention matrix (offsets 0-23).
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
kept AS (
    SELECT t.customer_id, t.transaction_time
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category = 'Telco Card' AND t.customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(transaction_time) AS first_time FROM kept GROUP BY 1),
cells AS (
    SELECT k.customer_id,
           CAST(date_trunc('month', f.first_time) AS DATE) AS cohort_month,
           CAST((year(k.transaction_time) - year(f.first_time)) * 12 + month(k.transaction_time) - month(f.first_time) AS INTEGER) AS subsequent_month
    FROM kept AS k JOIN firsts AS f ON k.customer_id = f.customer_id
),
counts AS (
    SELECT cohort_month, subsequent_month, count(DISTINCT customer_id) AS retained_users FROM cells GROUP BY 1, 2
),
sized AS (
    SELECT *, first_value(retained_users) OVER (PARTITION BY cohort_month ORDER BY subsequent_month) AS original_users
    FROM counts
),
retention AS (
    SELECT cohort_month, subsequent_month, retained_users, original_users,
           CASE WHEN (original_users) IS NULL OR (original_users) = 0 THEN NULL ELSE format('{:,.2f}%', (sign(retained_users) * ((abs(retained_users) * 20000 + (original_users)) // (2 * (original_users))))::DOUBLE / 100) END AS pct_retained_users
    FROM sized
)
SELECT cohort_month, original_users,
       min(CASE WHEN subsequent_month = 0 THEN pct_retained_users END) AS "0",
       min(CASE WHEN subsequent_month = 1 THEN pct_retained_users END) AS "1",
       min(CASE WHEN subsequent_month = 2 THEN pct_retained_users END) AS "2",
       min(CASE WHEN subsequent_month = 3 THEN pct_retained_users END) AS "3",
       min(CASE WHEN subsequent_month = 4 THEN pct_retained_users END) AS "4",
       min(CASE WHEN subsequent_month = 5 THEN pct_retained_users END) AS "5",
       min(CASE WHEN subsequent_month = 6 THEN pct_retained_users END) AS "6",
       min(CASE WHEN subsequent_month = 7 THEN pct_retained_users END) AS "7",
       min(CASE WHEN subsequent_month = 8 THEN pct_retained_users END) AS "8",
       min(CASE WHEN subsequent_month = 9 THEN pct_retained_users END) AS "9",
       min(CASE WHEN subsequent_month = 10 THEN pct_retained_users END) AS "10",
       min(CASE WHEN subsequent_month = 11 THEN pct_retained_users END) AS "11",
       min(CASE WHEN subsequent_month = 12 THEN pct_retained_users END) AS "12",
       min(CASE WHEN subsequent_month = 13 THEN pct_retained_users END) AS "13",
       min(CASE WHEN subsequent_month = 14 THEN pct_retained_users END) AS "14",
       min(CASE WHEN subsequent_month = 15 THEN pct_retained_users END) AS "15",
       min(CASE WHEN subsequent_month = 16 THEN pct_retained_users END) AS "16",
       min(CASE WHEN subsequent_month = 17 THEN pct_retained_users END) AS "17",
       min(CASE WHEN subsequent_month = 18 THEN pct_retained_users END) AS "18",
       min(CASE WHEN subsequent_month = 19 THEN pct_retained_users END) AS "19",
       min(CASE WHEN subsequent_month = 20 THEN pct_retained_users END) AS "20",
       min(CASE WHEN subsequent_month = 21 THEN pct_retained_users END) AS "21",
       min(CASE WHEN subsequent_month = 22 THEN pct_retained_users END) AS "22",
       min(CASE WHEN subsequent_month = 23 THEN pct_retained_users END) AS "23"
FROM retention
GROUP BY cohort_month, original_users
ORDER BY cohort_month
