-- Customers per pair of favourite products in consecutive calendar quarters.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
counts AS (
    SELECT t.customer_id,
           CAST(year(t.transaction_time) * 4 + quarter(t.transaction_time) - 1 AS INTEGER) AS q,
           s.category, s.sub_category, count(*) AS payments
    FROM tx AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND t.customer_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, q
        ORDER BY payments DESC, category ASC NULLS FIRST, sub_category ASC NULLS FIRST) AS rn
    FROM counts
),
fav AS (SELECT customer_id, q, category, sub_category FROM ranked WHERE rn = 1)
SELECT CAST(a.q // 4 AS INTEGER) AS year,
       CAST(a.q % 4 + 1 AS INTEGER) AS quarter,
       CAST((a.q + 1) // 4 AS INTEGER) AS next_year,
       CAST((a.q + 1) % 4 + 1 AS INTEGER) AS next_quarter,
       a.category AS from_category, a.sub_category AS from_sub_category,
       b.category AS to_category, b.sub_category AS to_sub_category,
       (a.category IS DISTINCT FROM b.category OR a.sub_category IS DISTINCT FROM b.sub_category) AS switched,
       count(*) AS customers
FROM fav AS a JOIN fav AS b ON a.customer_id = b.customer_id AND b.q = a.q + 1
GROUP BY ALL
