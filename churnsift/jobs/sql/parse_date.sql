SELECT ingest_seq, txn_date::DATE AS txn_date FROM raw_transactions
