-- Successful payments and revenue per month as known at every month close.
WITH deliveries AS (SELECT * FROM payments_2019 UNION ALL SELECT * FROM payments_2020),
closes AS (
    SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH, date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS close_time
    FROM deliveries WHERE transaction_id IS NOT NULL
),
known AS (
    SELECT c.close_time, d.*, row_number() OVER (PARTITION BY c.close_time, d.transaction_id
        ORDER BY d.loaded_at DESC, d.status_id NULLS LAST, d.charged_amount NULLS LAST, d.transaction_time) AS place
    FROM closes AS c JOIN deliveries AS d ON d.loaded_at < c.close_time WHERE d.transaction_id IS NOT NULL
),
figures AS (
    SELECT close_time, date_trunc('month', transaction_time) AS month, count(*) AS trans, coalesce(sum(charged_amount), 0) AS charged
    FROM known WHERE place = 1 AND status_id = 1 GROUP BY 1, 2
),
months AS (SELECT month, min(close_time) AS first_close FROM figures GROUP BY 1),
filled AS (
    SELECT c.close_time, m.month, coalesce(f.trans, 0) AS trans, coalesce(f.charged, 0) AS charged
    FROM months AS m JOIN closes AS c ON c.close_time >= m.first_close LEFT JOIN figures AS f ON f.close_time = c.close_time AND f.month = m.month
)
SELECT CAST(close_time AS DATE) AS close_date, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month, trans AS number_trans, charged AS total_charged,
       trans - lag(trans, 1, 0) OVER (PARTITION BY month ORDER BY close_time) AS trans_change,
       charged - lag(charged, 1, 0) OVER (PARTITION BY month ORDER BY close_time) AS charged_change
FROM filled
