-- uses: clean_customers, clean_transactions
SELECT txn_month,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (is_churned = 1) AS churned,
       (2000 * churned + active_customers) // (2 * active_customers) / 10 AS churn_rate_pct
FROM clean_transactions JOIN clean_customers USING (customer_id)
GROUP BY txn_month
