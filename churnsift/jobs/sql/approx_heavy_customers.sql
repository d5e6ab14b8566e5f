SELECT customer_id, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM raw_transactions
GROUP BY customer_id
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
