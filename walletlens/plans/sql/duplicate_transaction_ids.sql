-- Ids delivered in more than one distinct version, with what changed.
WITH tagged AS (
    SELECT *, 1 AS in19, 0 AS in20 FROM payments_2019
    UNION ALL
    SELECT *, 0 AS in19, 1 AS in20 FROM payments_2020
),
rows AS (
    SELECT transaction_id, customer_id, scenario_id, status_id, transaction_time, charged_amount, platform,
           merchant_ref, loaded_at, max(in19) AS in19, max(in20) AS in20
    FROM tagged GROUP BY ALL
)
SELECT transaction_id,
       count(*) AS versions,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT coalesce(CAST(status_id AS VARCHAR), '<null>')) > 1 AS status_changed,
       count(DISTINCT coalesce(CAST(charged_amount AS VARCHAR), '<null>')) > 1 AS amount_changed,
       max(in19) = 1 AND max(in20) = 1 AS in_both_tables
FROM rows
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
