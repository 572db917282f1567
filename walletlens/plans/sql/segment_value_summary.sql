-- Per segment: customers, total spend, mean recency and frequency.
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,1)) AS total_monetary,
       CAST(sign(sum(recency)) * ((abs(sum(recency)) * 200 + count(*)) // (2 * count(*))) AS DECIMAL(20,2)) / 100 AS avg_recency,
       CAST((sum(frequency) * 200 + count(*)) // (2 * count(*)) AS DECIMAL(20,2)) / 100 AS avg_frequency
FROM rfm_customers WHERE population = 'Telco Card'
GROUP BY segment
