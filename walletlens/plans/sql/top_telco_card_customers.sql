-- The 100 highest-spending Telco Card customers.
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, frequency DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, recency, frequency, monetary
FROM rfm_customers
WHERE population = 'Telco Card' AND customer_id IS NOT NULL AND monetary IS NOT NULL
ORDER BY rank_no
LIMIT 100
