WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id AS doc_id, CAST(b.id AS VARCHAR) AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM runs d JOIN runs b USING (run)
    WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
GROUP BY id
