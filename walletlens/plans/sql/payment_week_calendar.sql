-- Every payment date with its reporting week and weekday.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
days AS (SELECT CAST(transaction_time AS DATE) AS pay_date, count(*) AS row_count FROM tx GROUP BY 1)
SELECT pay_date,
       CAST(year(pay_date) AS INTEGER) AS year,
       CAST((dayofyear(pay_date) + dayofweek(date_trunc('year', pay_date)) - 1) // 7 + 1 AS INTEGER) AS week_number,
       CAST(dayofweek(pay_date) + 1 AS INTEGER) AS day_of_week,
       row_count
FROM days
