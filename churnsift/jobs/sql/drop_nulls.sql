SELECT * FROM raw_transactions WHERE NOT isnan(amount)
