-- uses: clean_transactions
-- Clean transactions with their amount as a decimal too.
SELECT *, amount::DECIMAL(18, 3) AS money FROM clean_transactions
