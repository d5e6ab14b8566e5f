-- uses: raw_amounts
-- Quartiles of whole cents have four decimal places, so the cast recovers them exactly.
SELECT (q1 - 3 * (q3 - q1))::DOUBLE AS lower_fence, (q3 + 3 * (q3 - q1))::DOUBLE AS upper_fence
FROM (SELECT quantile_cont(amount, 0.25)::DECIMAL(18, 4) AS q1,
             quantile_cont(amount, 0.75)::DECIMAL(18, 4) AS q3
      FROM raw_amounts)
