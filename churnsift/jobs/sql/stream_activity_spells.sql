-- uses: stream_dedup_transactions
WITH gaps AS (
    SELECT customer_id, txn_date,
           txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
    FROM stream_dedup_transactions
), numbered AS (
    SELECT *, sum(if(gap > 30, 1, 0)) OVER (PARTITION BY customer_id ORDER BY txn_date) AS spell
    FROM gaps
)
SELECT customer_id,
       min(txn_date) AS first_date,
       max(txn_date) AS last_date,
       count(*) AS transactions,
       max(max(txn_date)) OVER () - max(txn_date) > 30 AS ended
FROM numbered
GROUP BY customer_id, spell
