SELECT * FROM raw_transactions WHERE NOT isnan(amount) ORDER BY amount DESC, ingest_seq LIMIT 10
