-- uses: aged_customers
SELECT * EXCLUDE years REPLACE (years AS age) FROM aged_customers
