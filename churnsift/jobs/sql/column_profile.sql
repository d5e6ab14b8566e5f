-- uses: raw_columns, raw_cells
WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS n FROM raw_cells GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
       count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       first(value ORDER BY n DESC, value)
           FILTER (value IS NOT NULL AND actual_type = 'string') AS top_value,
       (max(length(value)) FILTER (actual_type = 'string'))::INT AS max_length
FROM raw_columns LEFT JOIN counts USING (table_name, column_name)
WHERE table_name != 'customer_imports'
GROUP BY ALL
