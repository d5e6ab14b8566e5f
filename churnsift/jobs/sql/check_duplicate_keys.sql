SELECT 'duplicates' AS check_name,
       'transaction_id' AS column_name,
       count(*) - count(DISTINCT transaction_id) AS n_rows
FROM raw_transactions
