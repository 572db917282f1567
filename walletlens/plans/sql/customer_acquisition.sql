-- First and last successful payment and counts per customer and product.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT t.customer_id, s.category, s.sub_category,
       min(t.transaction_time) AS first_time,
       max(t.transaction_time) AS last_time,
       count(*) AS payments,
       count(DISTINCT CAST(t.transaction_time AS DATE)) AS paying_days
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND t.customer_id IS NOT NULL
GROUP BY 1, 2, 3
