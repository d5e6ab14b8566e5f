-- uses: clean_customers, sales
SELECT customer_id, city, plan, round(sum(money), 2)::DOUBLE AS total_spend
FROM sales JOIN clean_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spend DESC, customer_id
LIMIT 10
