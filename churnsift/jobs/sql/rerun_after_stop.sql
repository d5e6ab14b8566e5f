-- uses: clean_customers, sales
SELECT unnest([1, 2]) AS run_no,
       txn_month,
       count(*) AS transactions,
       sum(money)::DOUBLE AS revenue,
       count(c.customer_id) AS matched_transactions
FROM sales LEFT JOIN clean_customers c USING (customer_id)
GROUP BY txn_month
