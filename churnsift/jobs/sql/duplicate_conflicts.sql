-- uses: raw_amounts
SELECT transaction_id,
       count(*) AS copies,
       min(ingest_seq) AS kept_seq,
       max(ingest_seq) AS last_seq,
       count(DISTINCT (customer_id, txn_date, amount, product_type, channel)) AS versions,
       concat_ws(',',
                 CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
                 CASE WHEN count(DISTINCT [txn_date]) > 1 THEN 'txn_date' END,
                 CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
                 CASE WHEN count(DISTINCT [product_type]) > 1 THEN 'product_type' END,
                 CASE WHEN count(DISTINCT [channel]) > 1 THEN 'channel' END) AS differing_columns
FROM raw_amounts
GROUP BY transaction_id
HAVING count(*) > 1
