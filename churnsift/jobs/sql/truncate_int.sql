-- uses: aged_customers
SELECT customer_id, c.years AS age, trunc(c.years)::INT AS years
FROM aged_customers c
WHERE c.years IS NULL OR c.years BETWEEN 18 AND 90
