-- Three-digit RFM score per Telco Card customer.
SELECT customer_id, recency, frequency, monetary,
       r_percent_rank, f_percent_rank, m_percent_rank, r_tier, f_tier, m_tier, rfm_score
FROM rfm_customers WHERE population = 'Telco Card'
