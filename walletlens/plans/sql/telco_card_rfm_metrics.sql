-- Recency, frequency and monetary value per Telco Card customer as of 2020-12-31.
SELECT customer_id, recency, frequency, monetary
FROM rfm_customers WHERE population = 'Telco Card'
