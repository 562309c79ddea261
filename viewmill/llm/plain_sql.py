"""DuckDB reference queries used to test the URL filter and benchmark overlap jobs."""

URL_VERDICTS = """
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), words AS (
    SELECT ['adult', 'porn', 'xxx', 'bets', 'betting', 'casino', 'poker', 'pills', 'viagra', 'spam',
            'ads'] AS blocked
), matched AS (
    SELECT urls.*,
           (SELECT arg_max(site || prefix, length(site || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS rule,
           list_filter(blocked, lambda word:
               contains('.' || replace(host, '-', '.'), '.' || word || '.'))[1] AS word
    FROM urls, words
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN word IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN rule IS NULL THEN word END AS host_word
FROM matched LEFT JOIN rules ON rule = site || prefix
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT number, id, is_item, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda n: {'start': n, 'passage': array_to_string(words[n:n + size - 1], ' ')}
    ), recursive := true)
    FROM texts, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.number, item.id::VARCHAR AS item_id,
           unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM passages doc JOIN passages item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE NOT is_item
GROUP BY number, id, len(words)
"""
