-- Monthly Billing payments, category compared ignoring case and trailing blanks.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
SELECT CAST(year(t.transaction_time) AS INTEGER) AS year,
       CAST(month(t.transaction_time) AS INTEGER) AS month,
       strftime(t.transaction_time, '%Y%m') AS time_calendar,
       count(t.transaction_id) AS number_trans
FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
WHERE t.status_id = 1 AND lower(regexp_replace(s.category, '[ \t\n\r\f]+$', '')) = 'billing'
GROUP BY 1, 2, 3
