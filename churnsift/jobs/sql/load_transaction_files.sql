WITH split AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS has_six,
           [nullif(trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' '), '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM transaction_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
), judged AS (
    SELECT line_id,
           CASE WHEN NOT has_six THEN 'bad_shape'
                WHEN f[1] || f[2] || f[3] || f[6] IS NULL THEN 'missing_field'
                WHEN NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d')
                     OR try_cast(f[3] AS DATE) IS NULL THEN 'bad_date'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS fields
    FROM split
)
SELECT line_id, status,
       fields[1] AS transaction_id,
       fields[2] AS customer_id,
       fields[3]::DATE AS txn_date,
       CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN fields[4]::DOUBLE END AS amount,
       fields[5] AS product_type,
       fields[6] AS channel
FROM judged
