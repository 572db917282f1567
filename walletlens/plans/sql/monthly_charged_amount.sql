-- Monthly charged total, mean and payment count per category.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
sums AS (
    SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
           CAST(month(t.transaction_time) AS INTEGER) AS month,
           s.category,
           count(t.transaction_id) AS number_trans,
           sum(t.charged_amount) AS total,
           count(t.charged_amount) AS amounts
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1
    GROUP BY 1, 2, 3
)
SELECT year, month, category, number_trans,
       CAST(total AS DECIMAL(38,0)) AS total_charged,
       CASE WHEN amounts = 0 THEN NULL
            ELSE CAST(sign(total) * ((abs(total) * 200 + amounts) // (2 * amounts)) AS DECIMAL(38,0)) / 100 END::DECIMAL(38,2) AS avg_charged
FROM sums
