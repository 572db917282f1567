-- Share of each utility among the three utilities' monthly Billing payments.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
counts AS (
    SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
           CAST(month(t.transaction_time) AS INTEGER) AS month,
           count(CASE WHEN s.sub_category = 'Electricity' THEN t.transaction_id END) AS electricity_trans,
           count(CASE WHEN s.sub_category = 'Internet' THEN t.transaction_id END) AS internet_trans,
           count(CASE WHEN s.sub_category = 'Water' THEN t.transaction_id END) AS water_trans
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND s.category = 'Billing'
    GROUP BY 1, 2
),
totals AS (
    SELECT *, CAST(electricity_trans + internet_trans + water_trans AS BIGINT) AS total_trans_month FROM counts
)
SELECT *,
       CASE WHEN total_trans_month = 0 THEN NULL ELSE format('{:,.2f}%', (sign(electricity_trans) * ((abs(electricity_trans) * 20000 + total_trans_month) // (2 * total_trans_month)))::DOUBLE / 100) END AS electricity_pct,
       CASE WHEN total_trans_month = 0 THEN NULL ELSE format('{:,.2f}%', (sign(internet_trans) * ((abs(internet_trans) * 20000 + total_trans_month) // (2 * total_trans_month)))::DOUBLE / 100) END AS internet_pct,
       CASE WHEN total_trans_month = 0 THEN NULL ELSE format('{:,.2f}%', (sign(water_trans) * ((abs(water_trans) * 20000 + total_trans_month) // (2 * total_trans_month)))::DOUBLE / 100) END AS water_pct
FROM totals
