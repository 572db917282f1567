-- Successful attempts of both exports with exact repeats removed.
SELECT * FROM payments_2019 WHERE status_id = 1
UNION
SELECT * FROM payments_2020 WHERE status_id = 1
