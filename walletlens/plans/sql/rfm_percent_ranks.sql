-- Global percent ranks of the three metrics, 0 best.
SELECT customer_id, recency, frequency, monetary,
       r_percent_rank, f_percent_rank, m_percent_rank
FROM rfm_customers WHERE population = 'Telco Card'
