-- uses: raw_amounts, raw_fences
SELECT *
FROM raw_amounts
WHERE amount IS NULL OR amount BETWEEN 0 AND (SELECT upper_fence FROM raw_fences)
