-- Per export: repeats, missing keys, orphan and unknown codes, odd amounts,
-- re-delivered ids and rows of another year.
WITH raw AS (
    SELECT 'payments_2019' AS source_table, 2019 AS table_year, * FROM payments_2019
    UNION ALL
    SELECT 'payments_2020' AS source_table, 2020 AS table_year, * FROM payments_2020
),
row_level AS (
    SELECT source_table,
           count(*) AS total_rows,
           count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
           count(*) FILTER (WHERE scenario_id IS NULL) AS null_scenario_id,
           count(*) FILTER (WHERE status_id IS NULL) AS null_status_id,
           count(*) FILTER (WHERE charged_amount IS NULL) AS null_charged_amount,
           count(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM scenario_dim)) AS orphan_scenario_rows,
           count(*) FILTER (WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM status_dim)) AS unknown_status_rows,
           count(*) FILTER (WHERE charged_amount <= 0) AS nonpositive_amount_rows,
           count(*) FILTER (WHERE year(transaction_time) <> table_year) AS wrong_year_rows
    FROM raw GROUP BY source_table
),
distinct_rows AS (
    SELECT DISTINCT source_table, transaction_id, customer_id, scenario_id, status_id, transaction_time,
           charged_amount, platform, merchant_ref, loaded_at
    FROM raw
),
distinct_level AS (SELECT source_table, count(*) AS n FROM distinct_rows GROUP BY 1),
repeated AS (
    SELECT source_table, count(*) AS repeated_ids
    FROM (SELECT source_table, transaction_id FROM distinct_rows WHERE transaction_id IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1)
    GROUP BY 1
)
SELECT r.source_table, r.total_rows, r.total_rows - d.n AS repeat_rows,
       r.null_transaction_id, r.null_customer_id, r.null_scenario_id, r.null_status_id, r.null_charged_amount,
       r.orphan_scenario_rows, r.unknown_status_rows, r.nonpositive_amount_rows,
       CAST(coalesce(p.repeated_ids, 0) AS BIGINT) AS repeated_ids, r.wrong_year_rows
FROM row_level AS r
JOIN distinct_level AS d ON r.source_table = d.source_table
LEFT JOIN repeated AS p ON r.source_table = p.source_table
