-- uses: aged_customers, raw_amounts, thresholds
SELECT 'customers' AS table_name, customer_id AS row_key, customer_id, 'age_out_of_range' AS reason
FROM aged_customers
WHERE years < 18 OR years > 90
UNION ALL
SELECT 'transactions', ingest_seq::VARCHAR, customer_id,
       CASE WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY transaction_id) THEN 'duplicate'
            WHEN amount < 0 THEN 'negative_amount'
            WHEN amount > (SELECT fence FROM thresholds) THEN 'above_fence' END AS reason
FROM raw_amounts
QUALIFY reason IS NOT NULL
