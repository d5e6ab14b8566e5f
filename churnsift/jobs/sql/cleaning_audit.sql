-- uses: clean_customers, clean_transactions
WITH sizes AS (
    SELECT (SELECT count(*) FROM raw_transactions) AS raw,
           (SELECT count(*) FROM dedup_keep_first) AS firsts,
           (SELECT count(*) FROM clean_transactions) AS clean
)
SELECT raw - firsts AS duplicates_removed,
       firsts - clean AS outliers_removed,
       (SELECT count(*) FROM clean_customers) AS clean_customers,
       clean AS clean_transactions
FROM sizes
