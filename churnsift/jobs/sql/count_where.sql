SELECT count(*) AS n_rows FROM raw_transactions WHERE amount = 0
