"""Reference implementation of the contamination report in DuckDB SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT is_item, id, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), windows AS (
    SELECT id AS item_id, words FROM ahead WHERE is_item AND (len(words) = 10 OR place = 0)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM (SELECT id, place, size, words[:size] AS words
          FROM ahead, (SELECT DISTINCT len(words) AS size FROM windows)
          WHERE NOT is_item AND len(words) >= size)
    JOIN windows USING (words)
), leaks AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN leaks USING (id)
WHERE NOT is_item
"""
