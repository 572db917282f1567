-- Per day, distinct whole rows exported identically into both years.
WITH shared AS (SELECT * FROM payments_2019 INTERSECT SELECT * FROM payments_2020)
SELECT CAST(transaction_time AS DATE) AS pay_date, count(*) AS shared_rows
FROM shared GROUP BY 1
