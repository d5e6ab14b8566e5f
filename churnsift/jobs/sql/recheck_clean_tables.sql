-- uses: quality_report, clean_cells, sales
WITH fenced AS (
    SELECT money,
           (quantile_cont(amount, 0.25) OVER ())::DECIMAL(24, 5) AS q1,
           (quantile_cont(amount, 0.75) OVER ())::DECIMAL(24, 5) AS q3
    FROM sales
), rechecked (check_name, n_after) AS (
    SELECT 'nulls', count(*) FROM clean_cells WHERE value IS NULL
    UNION ALL
    SELECT 'duplicates', count(*) - count(DISTINCT transaction_id) FROM sales
    UNION ALL
    SELECT 'outliers', count(*) FROM fenced
    WHERE money NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
    UNION ALL
    SELECT 'invalid_age', count(*) FROM clean_customers WHERE (age BETWEEN 0 AND 120) IS NOT TRUE
    UNION ALL
    SELECT 'negative', count(*) FROM sales WHERE amount < 0
)
SELECT check_name, coalesce(sum(n_rows), 0)::BIGINT AS n_before, n_after
FROM rechecked LEFT JOIN quality_report USING (check_name)
GROUP BY ALL
