-- uses: quality_report, cleaning_audit, churn_by_plan, churn_by_age_group
-- uses: spend_by_churn_status, monthly_trend, revenue_by_city
-- The manifest of a full run, without the locations.
WITH totals (position, output_name, n_rows, total) AS (
    SELECT 1, 'quality_report', count(*), sum(n_rows)::DOUBLE FROM quality_report
    UNION ALL
    SELECT 2, 'clean_customers', count(*), sum(age) FROM clean_customers
    UNION ALL
    SELECT 3, 'clean_transactions', count(*), sum(money) FROM sales
    UNION ALL
    SELECT 4, 'cleaning_audit', count(*), sum(duplicates_removed) FROM cleaning_audit
    UNION ALL
    SELECT 5, 'churn_by_plan', count(*), sum(churned) FROM churn_by_plan
    UNION ALL
    SELECT 6, 'churn_by_age_group', count(*), sum(customers) FROM churn_by_age_group
    UNION ALL
    SELECT 7, 'spend_by_churn_status', count(*), sum(total_spend) FROM spend_by_churn_status
    UNION ALL
    SELECT 8, 'monthly_trend', count(*), sum(total_revenue) FROM monthly_trend
    UNION ALL
    SELECT 9, 'revenue_by_city', count(*), sum(total_revenue) FROM revenue_by_city
)
SELECT position, output_name, n_rows, coalesce(total, 0) AS control_total FROM totals
