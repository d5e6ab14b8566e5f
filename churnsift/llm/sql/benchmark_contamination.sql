WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), placed AS (
    SELECT DISTINCT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item_id, unnest(range(d.place, d.place + len(i.run))) AS hit
    FROM runs d JOIN runs i ON d.word = i.word AND d.run[1:len(i.run)] = i.run
    WHERE NOT d.is_item AND i.is_item AND i.n_words < 13 AND i.place = 1
    UNION ALL
    SELECT d.id, CAST(i.id AS VARCHAR), unnest(range(d.place, d.place + 13))
    FROM runs d JOIN runs i USING (run)
    WHERE NOT d.is_item AND i.is_item AND len(run) = 13
), totals AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
