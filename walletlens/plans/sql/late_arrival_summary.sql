-- Per transaction month, late loads and the greatest delay in seconds.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
d AS (SELECT *, epoch_us(loaded_at) - epoch_us(transaction_time) AS delay FROM tx)
SELECT CAST(year(transaction_time) AS INTEGER) AS year,
       CAST(month(transaction_time) AS INTEGER) AS month,
       count(*) AS row_count,
       count(*) FILTER (WHERE delay > CAST(86400 AS BIGINT) * 1000000) AS late_rows,
       count(*) FILTER (WHERE delay > CAST(7 AS BIGINT) * 86400 * 1000000) AS very_late_rows,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
