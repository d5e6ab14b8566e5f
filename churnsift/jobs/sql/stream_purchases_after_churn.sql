WITH firsts AS (
    SELECT *
    FROM transaction_feed
    QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY transaction_id)
)
SELECT DISTINCT transaction_id, update_id, customer_id, updated_at, received_at
FROM firsts JOIN customer_updates USING (customer_id)
WHERE is_churned = 1 AND updated_at < received_at AND received_at <= updated_at + INTERVAL 168 HOURS
