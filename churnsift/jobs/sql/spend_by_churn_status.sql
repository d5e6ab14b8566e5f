-- uses: clean_customers, sales
SELECT is_churned,
       if(is_churned = 1, 'Churned', 'Retained') AS status,
       count(DISTINCT customer_id) AS customers,
       ((sum(money) * 1000)::HUGEINT + 5 * count(*)) // (10 * count(*)) / 100 AS avg_txn_amount,
       round(sum(money), 2)::DOUBLE AS total_spend
FROM sales JOIN clean_customers USING (customer_id)
GROUP BY is_churned
ORDER BY is_churned
