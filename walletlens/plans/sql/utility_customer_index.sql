-- Monthly utility customers indexed to the first month present.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
monthly AS (
    SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
           CAST(month(t.transaction_time) AS INTEGER) AS month,
           count(DISTINCT t.customer_id) AS number_cus
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.sub_category IN ('Electricity', 'Internet', 'Water')
    GROUP BY 1, 2
),
based AS (
    SELECT *, first_value(number_cus) OVER (ORDER BY year, month) AS starting_point FROM monthly
)
SELECT year, month, number_cus, starting_point,
       CASE WHEN starting_point = 0 THEN NULL ELSE format('{:,.2f}%', (sign(number_cus - starting_point) * ((abs(number_cus - starting_point) * 20000 + starting_point) // (2 * starting_point)))::DOUBLE / 100) END AS diff_pct
FROM based
ORDER BY year, month
