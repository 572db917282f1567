-- Each sub-category's monthly share within its category.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
counts AS (
    SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
           CAST(month(t.transaction_time) AS INTEGER) AS month,
           s.category, s.sub_category,
           count(t.transaction_id) AS number_trans
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1
    GROUP BY 1, 2, 3, 4
),
shares AS (
    SELECT *, CAST(sum(number_trans) OVER (PARTITION BY year, month, category) AS BIGINT) AS category_trans FROM counts
)
SELECT *,
       CASE WHEN category_trans = 0 THEN NULL ELSE format('{:,.2f}%', (sign(number_trans) * ((abs(number_trans) * 20000 + category_trans) // (2 * category_trans)))::DOUBLE / 100) END AS pct
FROM shares
