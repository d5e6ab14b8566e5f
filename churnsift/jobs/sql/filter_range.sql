-- uses: aged_customers
SELECT * EXCLUDE years FROM aged_customers WHERE years IS NULL OR years BETWEEN 18 AND 90
