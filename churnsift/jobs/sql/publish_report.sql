-- uses: quality_report, churn_by_plan, churn_by_age_group
-- uses: spend_by_churn_status, monthly_trend, revenue_by_city
WITH sections (section_no, title, row_no, row_label, measures, figures) AS (
    SELECT 1, 'DATA QUALITY SUMMARY',
           row_number() OVER (ORDER BY check_order, table_name, list_position(
               ['ingest_seq', 'transaction_id', 'customer_id', 'age', 'gender', 'city',
                'signup_date', 'plan', 'is_churned', 'txn_date', 'amount', 'product_type',
                'channel'],
               column_name)),
           message, ['n_rows'], [n_rows::DOUBLE]
    FROM quality_report
    UNION ALL
    SELECT 2, 'Churn Rate by Plan Type',
           row_number() OVER (ORDER BY churn_rate_pct DESC, plan), plan,
           ['total_customers', 'churned', 'churn_rate_pct'],
           [total_customers, churned, churn_rate_pct]
    FROM churn_by_plan
    UNION ALL
    SELECT 3, 'Churn Rate by Age Group', row_number() OVER (ORDER BY age_group), age_group,
           ['customers', 'churned', 'churn_rate_pct'], [customers, churned, churn_rate_pct]
    FROM churn_by_age_group
    UNION ALL
    SELECT 4, 'Average Spend: Churned vs Retained', row_number() OVER (ORDER BY is_churned), status,
           ['customers', 'avg_txn_amount', 'total_spend'], [customers, avg_txn_amount, total_spend]
    FROM spend_by_churn_status
    UNION ALL
    SELECT 5, 'Monthly Transaction Volume Trend', row_number() OVER (ORDER BY txn_month), txn_month,
           ['transactions', 'total_revenue', 'active_customers'],
           [transactions, total_revenue, active_customers]
    FROM monthly_trend
    UNION ALL
    SELECT 6, 'Top Cities by Revenue', row_number() OVER (ORDER BY total_revenue DESC, city), city,
           ['customers', 'total_revenue', 'avg_spend'], [customers, total_revenue, avg_spend]
    FROM revenue_by_city
)
SELECT section_no, title, row_no::INT AS row_no, row_label,
       unnest(measures) AS measure, unnest(figures) AS value
FROM sections
