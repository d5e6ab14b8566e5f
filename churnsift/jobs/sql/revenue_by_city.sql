-- uses: clean_customers, sales
SELECT city,
       count(DISTINCT customer_id) AS customers,
       round(sum(money), 2)::DOUBLE AS total_revenue,
       ((sum(money) * 1000)::HUGEINT + 5 * count(*)) // (10 * count(*)) / 100 AS avg_spend
FROM sales JOIN clean_customers USING (customer_id)
GROUP BY city
ORDER BY total_revenue DESC, city
