-- uses: column_profile
SELECT 'nulls' AS check_name, column_name, n_missing AS n_rows
FROM column_profile
WHERE table_name = 'raw_transactions'
