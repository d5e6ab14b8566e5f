-- uses: raw_amounts
SELECT * REPLACE (coalesce(amount, median(amount) OVER ()) AS amount) FROM raw_amounts
