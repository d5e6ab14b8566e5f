SELECT ingest_seq,
       printf('#%06d: %s by %s on %s', ingest_seq, transaction_id, customer_id, txn_date)
           AS description
FROM raw_transactions
