-- The stored columns of the raw tables, with their types as Spark names them.
SELECT table_name,
       column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS actual_type
FROM (SELECT 'raw_customers' AS table_name, * FROM (DESCRIBE raw_customers)
      UNION ALL
      SELECT 'raw_transactions', * FROM (DESCRIBE raw_transactions)
      UNION ALL
      SELECT 'customer_imports', * FROM (DESCRIBE customer_imports))
