-- Failed payments of each month and status, those followed by a success within 24 hours, and the money lost.
WITH tx AS (SELECT * FROM payments_2019 UNION SELECT * FROM payments_2020),
attempts AS (
    SELECT t.*, EXISTS (
        SELECT 1 FROM tx AS s
        WHERE s.status_id = 1 AND s.customer_id = t.customer_id AND s.scenario_id = t.scenario_id
          AND s.transaction_time >= t.transaction_time AND s.transaction_time <= t.transaction_time + INTERVAL 24 HOUR
    ) AS recovered
    FROM tx AS t JOIN status_dim AS d ON t.status_id = d.status_id
    WHERE d.status_group = 'failure' AND t.customer_id IS NOT NULL AND t.scenario_id IS NOT NULL
)
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month, status_id,
       count(*) AS failed_attempts, count(*) FILTER (recovered) AS recovered_attempts,
       coalesce(sum(charged_amount) FILTER (NOT recovered), 0) AS lost_amount
FROM attempts GROUP BY ALL
