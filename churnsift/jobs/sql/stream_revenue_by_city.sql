-- uses: accepted_feed, clean_customers
SELECT txn_date, city,
       count(*) AS transactions,
       sum(amount::DECIMAL(18, 3))::DOUBLE AS revenue,
       count(*) FILTER (received_at::DATE - txn_date > 7) AS late_transactions
FROM accepted_feed JOIN clean_customers USING (customer_id)
GROUP BY ALL
