-- Per month, attempts and customers by status with its description.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST(month(t.transaction_time) AS INTEGER) AS month,
       t.status_id, s.status_name,
       count(*) AS attempts,
       count(DISTINCT t.customer_id) AS customers
FROM tx AS t LEFT JOIN status_dim AS s ON t.status_id = s.status_id
GROUP BY 1, 2, 3, 4
