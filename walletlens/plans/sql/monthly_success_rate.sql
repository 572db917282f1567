-- Per month, attempts, successes and the success percent.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
counts AS (
    SELECT CAST(year(transaction_time) AS INTEGER) AS year,
           CAST(month(transaction_time) AS INTEGER) AS month,
           count(*) AS attempts,
           count(*) FILTER (WHERE status_id = 1) AS successes
    FROM tx GROUP BY 1, 2
)
SELECT *, CASE WHEN (attempts) IS NULL OR (attempts) = 0 THEN NULL ELSE format('{:,.2f}%', (sign(successes) * ((abs(successes) * 20000 + (attempts)) // (2 * (attempts))))::DOUBLE / 100) END AS success_pct FROM counts
