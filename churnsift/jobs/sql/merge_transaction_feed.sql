-- uses: clean_transactions, accepted_feed
SELECT *, 'history' AS origin FROM clean_transactions
UNION ALL
SELECT * EXCLUDE received_at, 'feed' FROM accepted_feed
