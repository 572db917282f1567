-- Retention of every 2019 Telco Card acquisition month at every offset.
WITH kept AS (
    SELECT DISTINCT t.customer_id, t.transaction_time
    FROM payments_2019 AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category = 'Telco Card'
),
firsts AS (SELECT customer_id, min(transaction_time) AS first_time FROM kept GROUP BY 1),
cells AS (
    SELECT k.customer_id, k.transaction_time,
           CAST(month(f.first_time) AS INTEGER) AS acquisition_month,
           CAST((year(k.transaction_time) - year(f.first_time)) * 12 + month(k.transaction_time) - month(f.first_time) AS INTEGER) AS subsequent_month
    FROM kept AS k JOIN firsts AS f ON k.customer_id IS NOT DISTINCT FROM f.customer_id
),
counts AS (
    SELECT acquisition_month, subsequent_month, count(DISTINCT customer_id) AS retained_users
    FROM cells GROUP BY 1, 2
),
sized AS (
    SELECT *, first_value(retained_users) OVER (PARTITION BY acquisition_month ORDER BY subsequent_month) AS original_users
    FROM counts
),
retention AS (
    SELECT acquisition_month, subsequent_month, retained_users, original_users,
           CASE WHEN (original_users) IS NULL OR (original_users) = 0 THEN NULL ELSE format('{:,.2f}%', (sign(retained_users) * ((abs(retained_users) * 20000 + (original_users)) // (2 * (original_users))))::DOUBLE / 100) END AS pct_retained_users
    FROM sized
)
SELECT * FROM retention
