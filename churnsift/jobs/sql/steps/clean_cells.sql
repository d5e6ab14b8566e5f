-- uses: clean_customers, clean_transactions
-- Every cell of both clean tables as text.
SELECT 'customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_customers)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'transactions', *
FROM (SELECT COLUMNS(*)::VARCHAR
      FROM (SELECT * REPLACE (amount + 0 AS amount) FROM clean_transactions))
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
