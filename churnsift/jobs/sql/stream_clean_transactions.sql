-- uses: flagged_feed, thresholds
WITH judged AS (
    SELECT *,
           CASE WHEN is_repeat THEN 'duplicate'
                WHEN amount IS NULL THEN 'imputed'
                WHEN amount < 0 THEN 'negative_amount'
                WHEN amount > (SELECT fence FROM thresholds) THEN 'above_fence'
                ELSE 'clean' END AS outcome
    FROM flagged_feed
)
SELECT feed_seq, transaction_id, outcome,
       if(outcome = 'imputed', (SELECT fill FROM thresholds), amount) AS amount,
       coalesce(product_type, 'Unknown') AS product_type,
       left(txn_date, 7) AS txn_month
FROM judged
