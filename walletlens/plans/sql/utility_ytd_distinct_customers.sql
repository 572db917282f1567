-- Weekly utility customers with the distinct customers seen so far that year.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
kept AS (
    SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
           CAST((dayofyear(CAST(t.transaction_time AS DATE)) + dayofweek(date_trunc('year', CAST(t.transaction_time AS DATE))) - 1) // 7 + 1 AS INTEGER) AS week_number,
           t.customer_id
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category IN ('Electricity', 'Internet', 'Water')
),
weeks AS (SELECT year, week_number, count(DISTINCT customer_id) AS number_customer FROM kept GROUP BY 1, 2)
SELECT w.year, w.week_number, w.number_customer,
       (SELECT count(DISTINCT k.customer_id) FROM kept AS k WHERE k.year = w.year AND k.week_number <= w.week_number) AS ytd_customers
FROM weeks AS w
