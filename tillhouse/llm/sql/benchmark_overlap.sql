WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark),
worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS length,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM worded WHERE side = 'item' AND len(words) > 0),
document_windows AS (
    SELECT id AS doc_id, length, unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT length FROM item_windows) WHERE side = 'document'),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS word
    FROM document_windows JOIN item_windows USING (phrase, length))
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE side = 'document'
GROUP BY id
