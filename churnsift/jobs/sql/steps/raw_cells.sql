-- uses: raw_amounts
-- Every cell of both raw tables as text.
SELECT 'raw_customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_transactions', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (amount + 0 AS amount) FROM raw_amounts))
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
