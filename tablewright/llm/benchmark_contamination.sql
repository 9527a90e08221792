WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id::varchar AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (width, run)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
