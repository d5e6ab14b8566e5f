-- uses: clean_transactions
SELECT row_number() OVER (ORDER BY txn_date, amount DESC NULLS LAST, transaction_id) AS position,
       transaction_id, customer_id, txn_date::VARCHAR AS txn_date, amount, product_type, channel
FROM clean_transactions
