-- Successful Billing payments per calendar day.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(t.transaction_time AS DATE) AS pay_date, count(t.transaction_id) AS number_trans
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND s.category = 'Billing'
GROUP BY 1
