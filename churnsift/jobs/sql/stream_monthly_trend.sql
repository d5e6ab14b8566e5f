-- uses: merge_transaction_feed
SELECT txn_month,
       count(*) AS transactions,
       round(sum(amount::DECIMAL(18, 3)), 2)::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS active_customers
FROM merge_transaction_feed
GROUP BY txn_month
