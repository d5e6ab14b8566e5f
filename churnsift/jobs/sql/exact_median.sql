SELECT median(amount) AS median FROM raw_transactions WHERE NOT isnan(amount)
