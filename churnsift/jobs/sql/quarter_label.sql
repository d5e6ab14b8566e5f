SELECT ingest_seq, left(txn_date, 4) || 'Q' || quarter(txn_date::DATE) AS txn_quarter
FROM raw_transactions
