-- Distinct rows missing a required key, with the names of the missing keys.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT *,
       concat_ws(',',
           CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN scenario_id IS NULL THEN 'scenario_id' END,
           CASE WHEN status_id IS NULL THEN 'status_id' END) AS reason
FROM tx
WHERE transaction_id IS NULL OR customer_id IS NULL OR scenario_id IS NULL OR status_id IS NULL
