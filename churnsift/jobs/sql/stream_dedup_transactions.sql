-- uses: dedup_keep_first
SELECT transaction_id, ingest_seq, customer_id, txn_date::DATE AS txn_date,
       amount, product_type, channel
FROM dedup_keep_first
