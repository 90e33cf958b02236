-- Every run of document words is compared with every window of the same length.
WITH split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark WHERE item_id IS NOT NULL
    )
), windows AS (
    SELECT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 13) AS size, unnest(range(1, len(words) - size + 2)) AS start
        FROM split
        WHERE side = 'item' AND len(words) > 0
    )
), runs AS (
    SELECT id, start, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM split, (SELECT DISTINCT size FROM windows)
        WHERE side = 'document'
    )
), hits AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS place
        FROM runs JOIN windows USING (size, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE side = 'document'
