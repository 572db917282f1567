-- RFM score and segment of every Telco Card customer at each month end of 2019 and 2020.
SELECT as_of, customer_id, recency, frequency, monetary, rfm_score, segment
FROM rfm_customers WHERE population = 'month end'
