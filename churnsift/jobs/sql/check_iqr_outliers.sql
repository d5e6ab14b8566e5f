-- uses: raw_amounts, raw_fences
SELECT 'outliers' AS check_name, 'amount' AS column_name, count(*) AS n_rows
FROM raw_amounts
WHERE amount < (SELECT lower_fence FROM raw_fences) OR amount > (SELECT upper_fence FROM raw_fences)
