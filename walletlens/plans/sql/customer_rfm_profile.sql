-- The stored per-customer RFM profile as of 2020-12-31.
SELECT customer_id, recency, frequency, monetary,
       r_percent_rank, f_percent_rank, m_percent_rank, r_tier, f_tier, m_tier, rfm_score, segment, as_of
FROM rfm_customers WHERE population = 'Telco Card'
