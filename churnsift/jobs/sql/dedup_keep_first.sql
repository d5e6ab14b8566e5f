-- uses: raw_amounts
SELECT *
FROM raw_amounts
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY transaction_id)
