SELECT ingest_seq, left(txn_date, 7) AS txn_month FROM raw_transactions
