-- uses: clean_customers, sales
SELECT plan, channel,
       count(*) AS transactions,
       count(*) FILTER (amount >= 1000) AS large_transactions,
       count(DISTINCT customer_id) AS customers,
       round(sum(money), 2)::DOUBLE AS revenue
FROM sales JOIN clean_customers USING (customer_id)
GROUP BY ALL
