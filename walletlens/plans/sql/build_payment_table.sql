-- Distinct rows with every required key present, with their transaction year and month.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT *, CAST(year(transaction_time) AS INTEGER) AS txn_year, CAST(month(transaction_time) AS INTEGER) AS txn_month
FROM tx
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND scenario_id IS NOT NULL AND status_id IS NOT NULL
