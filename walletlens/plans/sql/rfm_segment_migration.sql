-- Telco Card customers moving between segments from the end of 2019 to the end of 2020.
SELECT coalesce(past.segment, 'none') AS segment_from, latest.segment AS segment_to, count(*) AS customers
FROM rfm_customers AS latest
LEFT JOIN rfm_customers AS past
    ON past.customer_id = latest.customer_id AND past.population = 'month end' AND past.as_of = DATE '2019-12-31'
WHERE latest.population = 'month end' AND latest.as_of = DATE '2020-12-31'
GROUP BY ALL
