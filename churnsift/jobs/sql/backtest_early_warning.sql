-- uses: clean_customers, sales
WITH span AS (
    SELECT min(txn_date) AS first_day, max(txn_date) AS last_day FROM sales
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH))::DATE AS cutoff
    FROM span
), rated AS (
    SELECT cutoff, customer_id, is_churned,
           count(*) FILTER (txn_date BETWEEN cutoff - 180 AND cutoff - 91) AS n_prior,
           count(*) FILTER (txn_date BETWEEN cutoff - 90 AND cutoff - 1) AS n_recent,
           count(*) FILTER (txn_date BETWEEN cutoff AND cutoff + 89) AS n_later,
           sum(money) FILTER (txn_date BETWEEN cutoff - 180 AND cutoff - 91) AS spend
    FROM months, sales JOIN clean_customers USING (customer_id)
    WHERE cutoff - 180 >= first_day AND cutoff + 89 <= last_day
    GROUP BY ALL
    HAVING n_prior >= 3
), counted AS (
    SELECT cutoff,
           CASE WHEN n_recent = 0 THEN 'silent' WHEN 2 * n_recent < n_prior THEN 'fading' ELSE 'none' END AS warning,
           count(*) AS customers,
           count(*) FILTER (n_later = 0) AS lapsed,
           count(*) FILTER (is_churned = 1) AS churned,
           coalesce(sum(spend), 0)::DOUBLE AS prior_spend
    FROM rated
    GROUP BY ALL
)
SELECT cutoff, warning, customers, lapsed, churned,
       lapsed / customers AS lapse_rate,
       lapsed / nullif(sum(lapsed) OVER (PARTITION BY cutoff), 0) AS lapsed_share,
       prior_spend
FROM counted
