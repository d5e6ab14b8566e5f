-- uses: flagged_feed, thresholds
-- The feed rows that pass the history's thresholds, cleaned.
SELECT transaction_id,
       customer_id,
       txn_date::DATE AS txn_date,
       coalesce(amount, (SELECT fill FROM thresholds)) AS amount,
       coalesce(product_type, 'Unknown') AS product_type,
       channel,
       left(txn_date, 7) AS txn_month,
       left(txn_date, 4) || 'Q' || quarter(txn_date::DATE) AS txn_quarter,
       received_at
FROM flagged_feed
WHERE NOT is_repeat AND (amount < 0 OR amount > (SELECT fence FROM thresholds)) IS NOT TRUE
