-- Payments that repeat an earlier one of the same customer, product and amount within ten minutes.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, status_id NULLS LAST, customer_id NULLS LAST, scenario_id NULLS LAST,
                                 charged_amount NULLS LAST, transaction_time, merchant_ref NULLS LAST) AS place
    FROM (SELECT * FROM payments_2019 UNION ALL SELECT * FROM payments_2020) WHERE transaction_id IS NOT NULL
),
kept AS (SELECT * FROM ranked WHERE place = 1 AND status_id = 1 AND customer_id IS NOT NULL AND scenario_id IS NOT NULL AND charged_amount > 0),
pairs AS (
    SELECT p.*, e.transaction_id AS repeats_id, row_number() OVER (PARTITION BY p.transaction_id ORDER BY e.transaction_time DESC, e.transaction_id DESC) AS nearness
    FROM kept AS p JOIN kept AS e ON p.customer_id = e.customer_id AND p.scenario_id = e.scenario_id AND p.charged_amount = e.charged_amount
     AND (e.transaction_time < p.transaction_time OR (e.transaction_time = p.transaction_time AND e.transaction_id < p.transaction_id))
     AND e.transaction_time >= p.transaction_time - INTERVAL 10 MINUTE
     AND (p.merchant_ref = e.merchant_ref OR p.merchant_ref IS NULL OR e.merchant_ref IS NULL)
)
SELECT transaction_id, repeats_id, customer_id, scenario_id, transaction_time, charged_amount FROM pairs WHERE nearness = 1
