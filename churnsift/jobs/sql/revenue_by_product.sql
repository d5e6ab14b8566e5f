-- uses: sales
SELECT product_type, count(*) AS txns, round(sum(money), 2)::DOUBLE AS revenue
FROM sales
GROUP BY product_type
ORDER BY revenue DESC, product_type
