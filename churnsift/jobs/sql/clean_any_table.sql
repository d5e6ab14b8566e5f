WITH firsts AS (
    SELECT *
    FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM events)
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ts NULLS LAST, value NULLS LAST, event_type NULLS LAST, user_id NULLS LAST
    ) = 1
), kept AS (
    SELECT *,
           (quantile_cont(value, 0.25) OVER ())::DECIMAL(24, 8) AS q1,
           (quantile_cont(value, 0.75) OVER ())::DECIMAL(24, 8) AS q3
    FROM firsts
    QUALIFY value IS NULL OR value::DECIMAL(24, 8) BETWEEN 0 AND q3 + 1.5 * (q3 - q1)
)
SELECT event_id, user_id,
       coalesce(event_type, 'Unknown') AS event_type,
       coalesce(value, median(value) OVER ()) AS value,
       strftime(ts, '%Y-%m') AS event_month,
       year(ts) || 'Q' || quarter(ts) AS event_quarter
FROM kept
