WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda start: array_to_string(words[start:start + width - 1], ' ')
    )) AS phrase
    FROM split JOIN widths ON item_id IS NULL OR width = least(len(words), 13)
),
hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.place, own.place + own.width)) AS place
    FROM windows AS own JOIN windows AS item USING (phrase)
    WHERE own.doc_id IS NOT NULL AND item.item_id IS NOT NULL
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
