-- uses: monthly_totals
SELECT * FROM monthly_totals ORDER BY txn_month LIMIT 12
