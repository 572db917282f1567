-- Tiers 1-4 per metric from the percent ranks.
SELECT customer_id, recency, frequency, monetary,
       r_percent_rank, f_percent_rank, m_percent_rank, r_tier, f_tier, m_tier
FROM rfm_customers WHERE population = 'Telco Card'
