-- Monthly charged amounts per category split by sign: gross sales, reversed amount and net.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST(month(t.transaction_time) AS INTEGER) AS month,
       s.category,
       count(t.transaction_id) AS number_trans,
       count(*) FILTER (WHERE t.charged_amount > 0) AS charged_rows,
       CAST(coalesce(sum(t.charged_amount) FILTER (WHERE t.charged_amount > 0), 0) AS DECIMAL(38,0)) AS gross_charged,
       count(*) FILTER (WHERE t.charged_amount = 0) AS zero_amount_rows,
       count(*) FILTER (WHERE t.charged_amount < 0) AS reversal_rows,
       CAST(-coalesce(sum(t.charged_amount) FILTER (WHERE t.charged_amount < 0), 0) AS DECIMAL(38,0)) AS reversed_amount,
       count(*) FILTER (WHERE t.charged_amount IS NULL) AS missing_amount_rows,
       CAST(coalesce(sum(t.charged_amount), 0) AS DECIMAL(38,0)) AS net_charged
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1
GROUP BY 1, 2, 3
