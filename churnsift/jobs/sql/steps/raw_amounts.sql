-- Raw transactions with NaN as null.
SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount)
FROM raw_transactions
