-- uses: clean_customers
SELECT COLUMNS(*)::VARCHAR FROM clean_customers
