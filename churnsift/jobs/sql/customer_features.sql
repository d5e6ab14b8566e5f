-- uses: clean_customers, sales
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, channel) AS in_channel FROM sales
)
SELECT customer_id, age, plan, tenure_days, is_churned,
       count(transaction_id) AS txn_count,
       coalesce(sum(money), 0)::DOUBLE AS total_spend,
       median(amount) AS median_amount,
       count(DISTINCT txn_month) AS active_months,
       (DATE '2024-01-01' - max(txn_date))::INT AS recency_days,
       count(*) FILTER (txn_date BETWEEN '2023-10-03' AND '2023-12-31') AS txns_last_90d,
       count(*) FILTER (product_type = 'Refund') AS refunds,
       first(channel ORDER BY in_channel DESC, channel) AS top_channel
FROM clean_customers LEFT JOIN counted USING (customer_id)
GROUP BY ALL
