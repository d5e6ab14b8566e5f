-- uses: clean_cells
WITH stored_columns (table_name, column_name) AS (
    SELECT 'customers', unnest(['customer_id', 'age', 'gender', 'city', 'signup_date', 'plan',
                                'is_churned', 'tenure_days', 'age_group'])
    UNION ALL
    SELECT 'transactions', unnest(['transaction_id', 'customer_id', 'txn_date', 'amount',
                                   'product_type', 'channel', 'txn_month', 'txn_quarter'])
)
SELECT table_name, column_name,
       count(cells.column_name) AS n_rows,
       count(cells.column_name) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct
FROM stored_columns LEFT JOIN clean_cells cells USING (table_name, column_name)
GROUP BY ALL
