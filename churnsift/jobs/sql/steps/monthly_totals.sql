-- uses: sales
SELECT txn_month,
       count(*) AS transactions,
       round(sum(money), 2)::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS active_customers
FROM sales
GROUP BY txn_month
