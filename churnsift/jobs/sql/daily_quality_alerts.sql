-- uses: raw_amounts
WITH daily AS (
    SELECT txn_date::DATE AS txn_date,
           count(*) AS n_rows,
           count(*) FILTER (amount IS NULL) AS n_missing,
           count(*) FILTER (amount < 0) AS n_negative,
           count(*) FILTER (ingest_seq > first_seq) AS n_duplicates
    FROM (SELECT *, min(ingest_seq) OVER (PARTITION BY transaction_id) AS first_seq
          FROM raw_amounts)
    GROUP BY ALL
)
SELECT *,
       sum(n_missing) OVER earlier / sum(n_rows) OVER earlier AS baseline_rate,
       (n_missing * sum(n_rows) OVER earlier > 3 * n_rows * sum(n_missing) OVER earlier)
           IS TRUE AS alert
FROM daily
WINDOW earlier AS (
    ORDER BY txn_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
