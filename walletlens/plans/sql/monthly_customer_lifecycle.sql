-- Paying customers of each month by whether they paid before, and those who stopped.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_time) AS month
    FROM (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
    WHERE status_id = 1 AND customer_id IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active)
SELECT CAST(year(c.month) AS INTEGER) AS year, CAST(month(c.month) AS INTEGER) AS month,
       (SELECT count(*) FROM active AS a WHERE a.month = c.month) AS active_customers,
       (SELECT count(*) FROM active AS a WHERE a.month = c.month
          AND NOT EXISTS (SELECT 1 FROM active AS b WHERE b.customer_id = a.customer_id AND b.month < c.month)) AS new_customers,
       (SELECT count(*) FROM active AS a WHERE a.month = c.month
          AND EXISTS (SELECT 1 FROM active AS b WHERE b.customer_id = a.customer_id AND b.month = c.month - INTERVAL 1 MONTH)) AS retained_customers,
       (SELECT count(*) FROM active AS a WHERE a.month = c.month
          AND EXISTS (SELECT 1 FROM active AS b WHERE b.customer_id = a.customer_id AND b.month < c.month)
          AND NOT EXISTS (SELECT 1 FROM active AS b WHERE b.customer_id = a.customer_id AND b.month = c.month - INTERVAL 1 MONTH)) AS returned_customers,
       (SELECT count(*) FROM active AS a WHERE a.month = c.month - INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM active AS b WHERE b.customer_id = a.customer_id AND b.month = c.month)) AS lost_customers
FROM calendar AS c
