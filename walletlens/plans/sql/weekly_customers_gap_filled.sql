-- Every week of each year with Billing-utility rows, empty weeks as 0, and a
-- truncated mean over four calendar weeks.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
kept AS (
    SELECT t.* FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.category = 'Billing' AND s.sub_category IN ('Electricity', 'Internet', 'Water')
),
weekly AS (
    SELECT CAST(year(transaction_time) AS INTEGER) AS year,
           CAST((dayofyear(CAST(transaction_time AS DATE)) + dayofweek(date_trunc('year', CAST(transaction_time AS DATE))) - 1) // 7 + 1 AS INTEGER) AS week_number,
           count(DISTINCT customer_id) AS number_customer
    FROM kept GROUP BY 1, 2
),
years AS (SELECT DISTINCT CAST(year(transaction_time) AS INTEGER) AS year FROM kept),
calendar AS (
    SELECT y.year, CAST(w.week_number AS INTEGER) AS week_number
    FROM years AS y,
         LATERAL (SELECT unnest(range(1, CAST((dayofyear(make_date(y.year, 12, 31)) + dayofweek(make_date(y.year, 1, 1)) - 1) // 7 + 2 AS BIGINT))) AS week_number) AS w
),
filled AS (
    SELECT c.year, c.week_number, CAST(coalesce(w.number_customer, 0) AS BIGINT) AS number_customer
    FROM calendar AS c LEFT JOIN weekly AS w ON c.year = w.year AND c.week_number = w.week_number
)
SELECT *, CAST(sum(number_customer) OVER w // count(number_customer) OVER w AS BIGINT) AS avg_last_4_weeks
FROM filled
WINDOW w AS (PARTITION BY year ORDER BY week_number ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
