-- uses: dedup_keep_first
SELECT transaction_id,
       first(transaction_id) OVER (
           PARTITION BY customer_id, txn_date, amount, channel ORDER BY ingest_seq
       ) AS original_id,
       customer_id, txn_date::DATE AS txn_date, amount, channel
FROM dedup_keep_first
WHERE amount > 0
QUALIFY transaction_id != original_id
