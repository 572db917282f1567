-- Distinct rows filed in an export of another year.
SELECT 'payments_2019' AS source_table, * FROM (SELECT DISTINCT * FROM payments_2019 WHERE year(transaction_time) <> 2019)
UNION ALL
SELECT 'payments_2020' AS source_table, * FROM (SELECT DISTINCT * FROM payments_2020 WHERE year(transaction_time) <> 2020)
