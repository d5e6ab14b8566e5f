SELECT ingest_seq, transaction_id, customer_id, txn_date FROM raw_transactions
