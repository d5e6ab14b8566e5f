-- Feed rows with NaN as null, and whether their id was delivered before.
SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount),
       transaction_id IN (SELECT transaction_id FROM raw_transactions)
           OR feed_seq > min(feed_seq) OVER (PARTITION BY transaction_id) AS is_repeat
FROM transaction_feed
