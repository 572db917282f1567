-- Both exports stacked with exact whole-row repeats removed.
SELECT * FROM payments_2019
UNION
SELECT * FROM payments_2020
