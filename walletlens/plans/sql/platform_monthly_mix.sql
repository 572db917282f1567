-- Per month and cleaned app platform: attempts, successes and customers.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
labelled AS (
    SELECT *, lower(regexp_replace(platform, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')) AS cleaned FROM tx
)
SELECT CAST(year(transaction_time) AS INTEGER) AS year,
       CAST(month(transaction_time) AS INTEGER) AS month,
       CASE WHEN cleaned IS NULL OR cleaned = '' THEN 'unknown' ELSE cleaned END AS platform,
       count(*) AS attempts,
       count(*) FILTER (WHERE status_id = 1) AS successes,
       count(DISTINCT customer_id) AS customers
FROM labelled
GROUP BY 1, 2, 3
