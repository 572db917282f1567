-- Monthly distinct paying customers of any product and how many are new.
WITH tx AS (SELECT * FROM payments_2019 WHERE status_id = 1 UNION SELECT * FROM payments_2020 WHERE status_id = 1),
firsts AS (
    SELECT customer_id, min(transaction_time) AS first_time FROM tx WHERE customer_id IS NOT NULL GROUP BY 1
),
monthly AS (
    SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
           count(DISTINCT customer_id) AS number_cus
    FROM tx GROUP BY 1, 2
),
fresh AS (
    SELECT CAST(year(first_time) AS INTEGER) AS year, CAST(month(first_time) AS INTEGER) AS month, count(*) AS new_cus
    FROM firsts GROUP BY 1, 2
)
SELECT m.year, m.month, m.number_cus, CAST(coalesce(f.new_cus, 0) AS BIGINT) AS new_cus
FROM monthly AS m LEFT JOIN fresh AS f ON m.year = f.year AND m.month = f.month
