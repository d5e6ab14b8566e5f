SELECT channel, count(DISTINCT customer_id) AS n_distinct FROM raw_transactions GROUP BY channel
