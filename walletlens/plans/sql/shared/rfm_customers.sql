-- Each customer's recency, frequency and monetary value, ranks and segment, within several populations:
-- Telco Card and all products over both years, and Telco Card up to each month end.
WITH populations AS (
    SELECT 'Telco Card' AS population, DATE '2020-12-31' AS as_of
    UNION ALL SELECT 'all products', DATE '2020-12-31'
    UNION ALL SELECT 'month end', last_day(unnest(range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 MONTH)))
),
successes AS (
    SELECT *, scenario_id IN (SELECT scenario_id FROM scenario_dim WHERE sub_category = 'Telco Card') AS is_telco_card
    FROM (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020)
    WHERE status_id = 1
),
rfm_values AS (
    SELECT population, as_of, customer_id,
           CAST(min(as_of - CAST(transaction_time AS DATE)) AS INTEGER) AS recency,
           count(DISTINCT CAST(transaction_time AS DATE)) AS frequency,
           CAST(sum(charged_amount) AS DECIMAL(38,1)) AS monetary
    FROM successes JOIN populations ON CASE population
        WHEN 'all products' THEN true
        WHEN 'Telco Card' THEN is_telco_card
        ELSE is_telco_card AND customer_id IS NOT NULL AND transaction_time < as_of + 1
    END
    GROUP BY ALL
),
-- Customers that are strictly better, and all others. EXCLUDE GROUP leaves out ties.
better AS (
    SELECT *,
           count(*) OVER (PARTITION BY population, as_of) - 1 AS others,
           count(*) OVER (PARTITION BY population, as_of ORDER BY recency RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS more_recent,
           count(*) OVER (PARTITION BY population, as_of ORDER BY frequency DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS more_frequent,
           count(*) OVER (PARTITION BY population, as_of ORDER BY monetary DESC NULLS LAST RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS more_spending
    FROM rfm_values
),
-- A tier is 1 plus the number of quarters that the rank exceeds: more than a quarter of the others are better, and so on.
graded AS (
    SELECT *,
           coalesce(more_recent / nullif(others, 0), 0) AS r_percent_rank,
           coalesce(more_frequent / nullif(others, 0), 0) AS f_percent_rank,
           coalesce(more_spending / nullif(others, 0), 0) AS m_percent_rank,
           CAST(greatest(1, ceil(4 * r_percent_rank)) AS INTEGER) AS r_tier,
           CAST(greatest(1, ceil(4 * f_percent_rank)) AS INTEGER) AS f_tier,
           CAST(greatest(1, ceil(4 * m_percent_rank)) AS INTEGER) AS m_tier,
           concat(r_tier, f_tier, m_tier) AS rfm_score
    FROM better
),
-- The first rule that a score matches names its segment.
rules(place, pattern, segment) AS (
    VALUES (1, '111', 'Best Customers'),
           (2, '[3-4][3-4][1-4]', 'Lost Bad Customer'),
           (3, '[3-4]2[1-4]', 'Lost Customers'),
           (4, '21[1-4]', 'Almost Lost'),
           (5, '11[2-4]', 'Loyal Customers'),
           (6, '[1-2][1-3]1', 'Big Spenders'),
           (7, '[1-2]4[1-4]', 'New Customers'),
           (8, '[3-4]1[1-4]', 'Hibernating'),
           (9, '[1-2][2-3][2-4]', 'Potential Loyalists'),
           (10, '.*', 'unknown')
),
named AS (
    SELECT rfm_score, arg_min(segment, place) AS segment
    FROM (SELECT DISTINCT rfm_score FROM graded) JOIN rules ON regexp_full_match(rfm_score, pattern)
    GROUP BY rfm_score
),
rfm_customers AS (SELECT * FROM graded JOIN named USING (rfm_score))
