-- uses: raw_amounts, flagged_feed
WITH sides AS (
    SELECT false AS is_feed, amount, product_type, channel FROM raw_amounts
    UNION ALL
    SELECT true, amount, product_type, channel FROM flagged_feed
), cells (column_name, is_feed, number, text) AS (
    SELECT 'amount', is_feed, amount, NULL FROM sides
    UNION ALL
    SELECT 'product_type', is_feed, NULL, product_type FROM sides
    UNION ALL
    SELECT 'channel', is_feed, NULL, channel FROM sides
), missing AS (
    SELECT column_name,
           avg((number IS NULL AND text IS NULL)::INT) FILTER (NOT is_feed) AS missing_history,
           avg((number IS NULL AND text IS NULL)::INT) FILTER (is_feed) AS missing_feed
    FROM cells
    GROUP BY ALL
), counts AS (
    SELECT column_name, number, text,
           count(*) FILTER (NOT is_feed) AS history, count(*) FILTER (is_feed) AS feed
    FROM cells
    WHERE number IS NOT NULL OR text IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *,
           history / nullif(sum(history) OVER (PARTITION BY column_name), 0)
               - feed / nullif(sum(feed) OVER (PARTITION BY column_name), 0) AS gap
    FROM counts
), distances AS (
    SELECT column_name,
           CASE WHEN column_name = 'amount' THEN max(abs(so_far))
                ELSE sum(abs(gap)) / 2 END AS distance,
           count(*) FILTER (history = 0) AS new_values
    FROM (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY number) AS so_far FROM gaps)
    GROUP BY column_name
)
SELECT column_name, missing_history, missing_feed, distance, coalesce(new_values, 0) AS new_values
FROM (SELECT unnest(['amount', 'product_type', 'channel']) AS column_name)
LEFT JOIN missing USING (column_name)
LEFT JOIN distances USING (column_name)
