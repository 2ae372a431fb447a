WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
    )
), phrases AS (
    SELECT item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[first : first + 9], ' ')
        FOR first IN range(1, greatest(len(words) - 9, 1) + 1)
    ]) AS phrase
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[first : first + width - 1], ' ')
        FOR first IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM split, (SELECT DISTINCT width FROM phrases)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM runs JOIN phrases USING (width, phrase)
), totals AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
