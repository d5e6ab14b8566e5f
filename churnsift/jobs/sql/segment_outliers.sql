-- uses: dedup_keep_first
WITH segmented AS (
    SELECT transaction_id, coalesce(product_type, 'Unknown') AS product, channel, amount,
           (quantile_cont(amount, 0.25) OVER segment)::DECIMAL(24, 4) AS q1,
           (quantile_cont(amount, 0.75) OVER segment)::DECIMAL(24, 4) AS q3
    FROM dedup_keep_first
    WINDOW segment AS (PARTITION BY coalesce(product_type, 'Unknown'), channel)
)
SELECT transaction_id, product AS product_type, channel, amount,
       (q1 - 3 * (q3 - q1))::DOUBLE AS lower_fence,
       (q3 + 3 * (q3 - q1))::DOUBLE AS upper_fence
FROM segmented
WHERE amount::DECIMAL(24, 4) NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
