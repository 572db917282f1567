-- Acquisition month and months since, per 2019 Telco Card payer and payment time.
WITH kept AS (
    SELECT DISTINCT t.customer_id, t.transaction_time
    FROM payments_2019 AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category = 'Telco Card'
),
firsts AS (SELECT customer_id, min(transaction_time) AS first_time FROM kept GROUP BY 1),
cells AS (
    SELECT k.customer_id, k.transaction_time,
           CAST(month(f.first_time) AS INTEGER) AS acquisition_month,
           CAST((year(k.transaction_time) - year(f.first_time)) * 12 + month(k.transaction_time) - month(f.first_time) AS INTEGER) AS subsequent_month
    FROM kept AS k JOIN firsts AS f ON k.customer_id IS NOT DISTINCT FROM f.customer_id
)
SELECT customer_id, transaction_time, acquisition_month, subsequent_month FROM cells
