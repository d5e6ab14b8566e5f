-- uses: dedup_keep_first, thresholds
SELECT transaction_id,
       customer_id,
       txn_date::DATE AS txn_date,
       coalesce(amount, (SELECT fill FROM thresholds)) AS amount,
       coalesce(product_type, 'Unknown') AS product_type,
       channel,
       left(txn_date, 7) AS txn_month,
       left(txn_date, 4) || 'Q' || quarter(txn_date::DATE) AS txn_quarter
FROM dedup_keep_first
WHERE amount IS NULL OR amount BETWEEN 0 AND (SELECT fence FROM thresholds)
