"""DuckDB reference queries for the exact corpus jobs, written for clarity rather than speed."""

CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), items AS (
    SELECT id, w, least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0
), windows AS (
    SELECT id, unnest([array_to_string(w[i:i + width - 1], ' ')
                       FOR i IN range(1, len(w) - width + 2)]) AS gram
    FROM items
), scanned AS (
    SELECT id, width, unnest(range(1, len(w) - width + 2)) AS start,
           unnest([array_to_string(w[i:i + width - 1], ' ')
                   FOR i IN range(1, len(w) - width + 2)]) AS gram
    FROM (SELECT id, w, unnest((SELECT list(DISTINCT width) FROM items)) AS width
          FROM words WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT s.id, w.id::VARCHAR AS item, unnest(range(start, start + width)) AS place
          FROM scanned s JOIN windows w USING (gram))
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

LINES_KEPT = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS lost
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT lost), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

WORDS_OUTSIDE_REPEATS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS gram
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, word, place, count(gram) OVER (PARTITION BY gram) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS lost
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (lost) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
