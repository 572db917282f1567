-- Status codes missing from the status list (NULL as one more row), with volume.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT status_id, count(*) AS row_count, min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM tx
WHERE status_id IS NULL OR status_id NOT IN (SELECT status_id FROM status_dim)
GROUP BY status_id
