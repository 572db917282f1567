-- Monthly successful Billing payments split into three utility columns.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST(month(t.transaction_time) AS INTEGER) AS month,
       count(CASE WHEN s.sub_category = 'Electricity' THEN t.transaction_id END) AS electricity,
       count(CASE WHEN s.sub_category = 'Internet' THEN t.transaction_id END) AS internet,
       count(CASE WHEN s.sub_category = 'Water' THEN t.transaction_id END) AS water
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2
ORDER BY 1, 2
