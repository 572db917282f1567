-- Distinct utility customers per year and reporting week.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST((dayofyear(CAST(t.transaction_time AS DATE)) + dayofweek(date_trunc('year', CAST(t.transaction_time AS DATE))) - 1) // 7 + 1 AS INTEGER) AS week_number,
       count(DISTINCT t.customer_id) AS number_customer
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND s.sub_category IN ('Electricity', 'Internet', 'Water')
GROUP BY 1, 2
