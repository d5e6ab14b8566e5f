-- uses: raw_columns, raw_cells
WITH customer_columns (column_name, expected_type) AS (
    VALUES ('customer_id', 'string'), ('age', 'double'), ('gender', 'string'), ('city', 'string'),
           ('signup_date', 'date'), ('plan', 'string'), ('is_churned', 'int')
), transaction_columns (column_name, expected_type) AS (
    VALUES ('transaction_id', 'string'), ('customer_id', 'string'), ('txn_date', 'date'),
           ('amount', 'double'), ('product_type', 'string'), ('channel', 'string')
), expected AS (
    SELECT unnest(['raw_customers', 'customer_imports']) AS table_name, * FROM customer_columns
    UNION ALL
    SELECT 'raw_transactions', * FROM transaction_columns
), cells AS (
    SELECT table_name, column_name, trim(value, ' ') AS text FROM raw_cells WHERE value IS NOT NULL
    UNION ALL
    SELECT 'customer_imports', column_name, trim(value, ' ')
    FROM customer_imports UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), failures AS (
    SELECT table_name, column_name, count(*) AS n
    FROM cells JOIN expected USING (table_name, column_name)
    WHERE NOT CASE expected_type
        WHEN 'double' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                         AND try_cast(text AS DATE) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL
        ELSE true END
    GROUP BY ALL
)
SELECT table_name, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing'
            WHEN expected_type IS NULL THEN 'extra'
            WHEN expected_type = actual_type THEN 'ok'
            ELSE 'mistyped' END AS status,
       CASE status WHEN 'ok' THEN 0 WHEN 'mistyped' THEN coalesce(n, 0) END AS n_unconvertible
FROM expected
FULL JOIN raw_columns USING (table_name, column_name)
LEFT JOIN failures USING (table_name, column_name)
