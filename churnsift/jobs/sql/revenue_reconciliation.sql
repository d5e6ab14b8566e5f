-- uses: clean_customers, raw_amounts, sales
WITH traced AS (
    SELECT left(r.txn_date, 7) AS txn_month,
           r.amount,
           r.amount::DECIMAL(24, 3) AS raw,
           f.ingest_seq IS NOT NULL AS is_first,
           s.money AS clean,
           r.customer_id IN (SELECT customer_id FROM clean_customers) AS is_matched
    FROM raw_amounts r
    LEFT JOIN dedup_keep_first f ON f.ingest_seq = r.ingest_seq
    LEFT JOIN sales s ON s.transaction_id = f.transaction_id
), sums AS (
    SELECT txn_month,
           sum(raw) AS raw_amount,
           sum(raw) FILTER (NOT is_first) AS duplicate_amount,
           sum(raw) FILTER (is_first AND amount < 0) AS negative_amount,
           sum(raw) FILTER (is_first AND amount >= 0 AND clean IS NULL) AS outlier_amount,
           sum(clean) FILTER (amount IS NULL) AS imputed_amount,
           sum(clean) AS clean_revenue,
           sum(clean) FILTER (NOT is_matched) AS unmatched_revenue
    FROM traced
    GROUP BY txn_month
)
SELECT txn_month, coalesce(COLUMNS(* EXCLUDE txn_month), 0)::DOUBLE FROM sums
