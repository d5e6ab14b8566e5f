-- uses: aged_customers
SELECT 'invalid_range' AS check_name, 'age' AS column_name, count(*) AS n_rows
FROM aged_customers
WHERE years IS NULL OR years < 0 OR years > 120
