-- What became of every row of the two yearly exports, in load order.
WITH d1 AS (SELECT DISTINCT * FROM payments_2019), d2 AS (SELECT DISTINCT * FROM payments_2020),
new2 AS (SELECT * FROM d2 EXCEPT SELECT * FROM d1),
counts AS (
    SELECT 1 AS load_order, 'payments_2019' AS source_table, (SELECT count(*) FROM payments_2019) AS rows_read, (SELECT count(*) FROM d1) AS distinct_rows,
           count(*) AS new_rows, count(*) FILTER (transaction_id IS NULL OR customer_id IS NULL OR scenario_id IS NULL OR status_id IS NULL) AS rejected_rows FROM d1
    UNION ALL
    SELECT 2, 'payments_2020', (SELECT count(*) FROM payments_2020), (SELECT count(*) FROM d2),
           count(*), count(*) FILTER (transaction_id IS NULL OR customer_id IS NULL OR scenario_id IS NULL OR status_id IS NULL) FROM new2
)
SELECT CAST(load_order AS INTEGER) AS load_order, source_table, rows_read, rows_read - distinct_rows AS repeated_rows, distinct_rows - new_rows AS already_read_rows,
       rejected_rows, new_rows - rejected_rows AS loaded_rows
FROM counts
