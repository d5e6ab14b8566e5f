-- uses: dedup_keep_first
-- The upper fence of the first copies, and the median of the amounts that it keeps.
WITH quartiles AS (
    SELECT quantile_cont(amount, 0.25)::DECIMAL(18, 4) AS q1,
           quantile_cont(amount, 0.75)::DECIMAL(18, 4) AS q3
    FROM dedup_keep_first
), upper AS (
    SELECT (q3 + 3 * (q3 - q1))::DOUBLE AS fence FROM quartiles
)
SELECT fence,
       (SELECT round(median(amount), 3)
        FROM dedup_keep_first
        WHERE amount BETWEEN 0 AND fence) AS fill
FROM upper
