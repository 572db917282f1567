-- Successful Billing payments and paying customers per quarter.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST(quarter(t.transaction_time) AS INTEGER) AS quarter,
       count(t.transaction_id) AS number_trans,
       count(DISTINCT t.customer_id) AS number_cus
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2
