-- uses: dedup_keep_first
WITH RECURSIVE passes (k, round_no, n_values, q1, q3, upper_fence, remaining) AS (
    SELECT unnest([1.5, 3.0]), 0, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
           list(amount)
    FROM dedup_keep_first
    WHERE amount IS NOT NULL
    UNION ALL
    SELECT k, round_no + 1, len(remaining), low::DOUBLE, high::DOUBLE, fence,
           [amount FOR amount IN remaining IF amount >= 0 AND amount <= fence]
    FROM (SELECT k, round_no, remaining,
                 list_aggregate(remaining, 'quantile_cont', 0.25)::DECIMAL(18, 4) AS low,
                 list_aggregate(remaining, 'quantile_cont', 0.75)::DECIMAL(18, 4) AS high,
                 (high + k * (high - low))::DOUBLE AS fence
          FROM passes
          WHERE len(remaining) > 0 AND len(remaining) IS DISTINCT FROM n_values)
)
SELECT k::DOUBLE AS k, round_no, n_values, q1, q3, upper_fence, n_values - len(remaining) AS removed
FROM passes
WHERE round_no > 0
