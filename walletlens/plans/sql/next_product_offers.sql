-- The three products each customer lacks that the customers of one of their own products have most often.
WITH owned AS (
    SELECT DISTINCT t.customer_id, s.sub_category AS product
    FROM (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020) AS t JOIN scenario_dim AS s ON t.scenario_id = s.scenario_id
    WHERE t.status_id = 1 AND t.customer_id IS NOT NULL AND s.sub_category IS NOT NULL
),
sizes AS (SELECT product, count(*) AS customers FROM owned GROUP BY 1),
shares AS (
    SELECT a.product AS own, b.product AS other, count(*) / max(s.customers) AS share
    FROM owned AS a JOIN owned AS b ON a.customer_id = b.customer_id AND a.product <> b.product JOIN sizes AS s ON s.product = a.product
    GROUP BY 1, 2
),
scored AS (
    SELECT o.customer_id, h.other, h.share, h.own,
           row_number() OVER (PARTITION BY o.customer_id, h.other ORDER BY h.share DESC, s.customers DESC, h.own) AS place
    FROM owned AS o JOIN shares AS h ON o.product = h.own JOIN sizes AS s ON s.product = h.own
    WHERE NOT EXISTS (SELECT 1 FROM owned AS x WHERE x.customer_id = o.customer_id AND x.product = h.other)
),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.customer_id ORDER BY r.share DESC, s.customers DESC, r.other) AS offer_rank
    FROM scored AS r JOIN sizes AS s ON s.product = r.other WHERE r.place = 1
)
SELECT customer_id, CAST(offer_rank AS INTEGER) AS offer_rank, other AS product, share AS score, own AS because_of FROM ranked WHERE offer_rank <= 3
