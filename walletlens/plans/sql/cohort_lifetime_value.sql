-- Telco Card money per acquisition month and month since, with its running total per customer.
WITH kept AS (
    SELECT t.customer_id, date_trunc('month', t.transaction_time) AS month, t.charged_amount
    FROM (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020) AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category = 'Telco Card' AND t.customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort FROM kept GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM firsts GROUP BY 1),
grid AS (SELECT cohort, users, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM kept)) + 1)) AS since FROM sizes),
sums AS (
    SELECT f.cohort, date_diff('month', f.cohort, k.month) AS since, sum(k.charged_amount) AS charged
    FROM kept AS k JOIN firsts AS f ON k.customer_id = f.customer_id GROUP BY 1, 2
),
filled AS (
    SELECT g.cohort, g.since, g.users, coalesce(s.charged, 0) AS charged
    FROM grid AS g LEFT JOIN sums AS s ON g.cohort = s.cohort AND g.since = s.since
),
totals AS (SELECT *, sum(charged) OVER (PARTITION BY cohort ORDER BY since) AS total FROM filled)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(since AS INTEGER) AS subsequent_month, users AS original_users, charged AS month_charged, total AS total_charged,
       (sign(total) * ((abs(total) * 200 + users) // (2 * users)))::DOUBLE / 100 AS value_per_user
FROM totals
