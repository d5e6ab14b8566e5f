SELECT 'negative' AS check_name, 'amount' AS column_name, count(*) AS n_rows
FROM raw_transactions
WHERE amount < 0
