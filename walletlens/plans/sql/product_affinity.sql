-- Pairs of products by how many customers have paid for both, against chance.
WITH owned AS (
    SELECT DISTINCT t.customer_id, s.sub_category AS product
    FROM (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020) AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND t.customer_id IS NOT NULL AND s.sub_category IS NOT NULL
),
sizes AS (SELECT product, count(*) AS customers FROM owned GROUP BY 1),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers_both
    FROM owned AS a JOIN owned AS b ON a.customer_id = b.customer_id AND a.product < b.product GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, a.customers AS customers_a, b.customers AS customers_b, p.customers_both,
       p.customers_both::DOUBLE * (SELECT count(DISTINCT customer_id) FROM owned) / (a.customers::DOUBLE * b.customers) AS lift
FROM pairs AS p JOIN sizes AS a ON p.product_a = a.product JOIN sizes AS b ON p.product_b = b.product
