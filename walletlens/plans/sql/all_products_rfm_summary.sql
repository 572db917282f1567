-- Segment sizes over successful payments of every product.
SELECT segment, count(customer_id) AS number_users,
       CAST(sum(number_users) OVER () AS BIGINT) AS total_users,
       format('{:,.2f}%', ((number_users * 20000 + total_users) // nullif(2 * total_users, 0))::DOUBLE / 100) AS pct
FROM rfm_customers WHERE population = 'all products'
GROUP BY segment
ORDER BY number_users DESC, segment
