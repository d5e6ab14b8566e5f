WITH totals AS (
    SELECT customer_id, sum(round(amount * 100)::HUGEINT) AS cents, count(*) AS n
    FROM raw_transactions
    WHERE NOT isnan(amount)
    GROUP BY customer_id
)
SELECT customer_id,
       cents / 100 AS total,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS mean
FROM totals
