-- Distinct utility customers and payments per year.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       count(DISTINCT t.customer_id) AS number_customer,
       count(t.transaction_id) AS number_trans
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND s.sub_category IN ('Electricity', 'Internet', 'Water')
GROUP BY 1
