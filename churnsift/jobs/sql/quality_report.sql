-- uses: raw_cells, check_duplicate_keys, check_iqr_outliers, check_valid_range, check_negative
WITH nulls AS (
    SELECT replace(table_name, 'raw_', '') AS table_name, column_name, count(*) AS n_rows
    FROM raw_cells
    WHERE value IS NULL
    GROUP BY ALL
), findings AS (
    SELECT 1 AS check_order, 'nulls' AS check_name, table_name, column_name, n_rows,
           format('NULLS in {}.{}: {} rows', table_name, column_name, n_rows) AS message
    FROM nulls
    UNION ALL
    SELECT 2, check_name, 'transactions', column_name, n_rows,
           format('DUPLICATE transaction_ids: {} rows', n_rows)
    FROM check_duplicate_keys
    UNION ALL
    SELECT 3, check_name, 'transactions', column_name, n_rows,
           format('OUTLIERS in amount: {} rows outside 3×IQR', n_rows)
    FROM check_iqr_outliers
    UNION ALL
    SELECT 4, 'invalid_age', 'customers', column_name, n_rows,
           format('INVALID ages: {} rows (null, negative, or >120)', n_rows)
    FROM check_valid_range
    UNION ALL
    SELECT 5, check_name, 'transactions', column_name, n_rows,
           format('NEGATIVE amounts: {} rows', n_rows)
    FROM check_negative
)
SELECT * FROM findings WHERE n_rows > 0
