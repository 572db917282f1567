-- Payments, revenue and customers for every period, product level and platform, totals included.
WITH kept AS (
    SELECT t.transaction_id, t.customer_id, t.charged_amount, strftime(t.transaction_time, '%Y%m') AS month, s.category, s.sub_category,
           CASE WHEN trim(coalesce(t.platform, '')) = '' THEN 'unknown' ELSE lower(trim(t.platform)) END AS platform
    FROM (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020) AS t LEFT JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1
),
expanded AS (
    SELECT k.transaction_id, k.customer_id, k.charged_amount,
           CASE p.n WHEN 1 THEN substr(month, 1, 4) WHEN 2 THEN month END AS period,
           CASE l.n WHEN 0 THEN 'all' WHEN 1 THEN 'category' ELSE 'sub_category' END AS product_level,
           CASE WHEN l.n > 0 THEN category END AS category, CASE WHEN l.n > 1 THEN sub_category END AS sub_category,
           CASE q.n WHEN 1 THEN platform END AS platform
    FROM kept AS k, range(3) AS p(n), range(3) AS l(n), range(2) AS q(n)
)
SELECT period, product_level, category, sub_category, platform, count(transaction_id) AS number_trans, coalesce(sum(charged_amount), 0) AS total_charged,
       count(DISTINCT customer_id) AS customers
FROM expanded GROUP BY ALL
