-- The 20 customers with most successful payments and their share of all successes.
WITH tx AS (SELECT * FROM payments_2019 WHERE status_id = 1 UNION SELECT * FROM payments_2020 WHERE status_id = 1),
counts AS (SELECT customer_id, count(*) AS payments FROM tx GROUP BY 1),
total AS (SELECT count(*) AS n FROM tx)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, customer_id ASC) AS INTEGER) AS rank_no,
       customer_id, payments,
       CAST(CAST((payments * 2000000 + n) // (2 * n) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(12,6)) AS share
FROM counts, total
WHERE customer_id IS NOT NULL
ORDER BY payments DESC, customer_id ASC
LIMIT 20
