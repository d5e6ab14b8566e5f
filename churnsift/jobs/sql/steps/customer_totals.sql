-- uses: clean_customers, sales
-- Every clean customer with the totals of their transactions.
SELECT c.*,
       count(s.transaction_id) AS txn_count,
       coalesce(sum(s.money), 0) AS spend,
       max(s.txn_date) AS last_purchase
FROM clean_customers c LEFT JOIN sales s USING (customer_id)
GROUP BY ALL
