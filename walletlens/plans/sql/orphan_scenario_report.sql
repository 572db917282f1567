-- Scenario ids missing from the product hierarchy, with volume and time range.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT scenario_id,
       count(*) AS row_count,
       count(*) FILTER (WHERE status_id = 1) AS successful_rows,
       count(DISTINCT customer_id) AS customers,
       min(transaction_time) AS first_time,
       max(transaction_time) AS last_time
FROM tx
WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM scenario_dim)
GROUP BY scenario_id
