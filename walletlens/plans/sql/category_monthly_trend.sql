-- Monthly successful payments and paying customers per category.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST(month(t.transaction_time) AS INTEGER) AS month,
       s.category,
       count(t.transaction_id) AS number_trans,
       count(DISTINCT t.customer_id) AS number_cus
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1
GROUP BY 1, 2, 3
