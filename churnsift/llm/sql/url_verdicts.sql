-- The verdicts of the rules. They are the whole result where no page links to an alias.
WITH rules(domain, prefix, action) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), best AS (
    SELECT host, path, domain || prefix AS rule, action
    FROM (SELECT DISTINCT host, path FROM parts)
    JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY host, path ORDER BY length(rule) DESC, action) = 1
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict,
       CAST(NULL AS VARCHAR) AS blocked_alias
FROM parts LEFT JOIN best USING (host, path)
