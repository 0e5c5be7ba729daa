WITH worded AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::TEXT AS item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT item_id, least(len(words), 13) AS size, words[start:start + 12] AS run
    FROM worded, unnest(range(1, greatest(len(words) - 12, 1) + 1)) t(start)
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, size, unnest([words[i:i + size - 1] FOR i IN starts]) AS run,
           unnest(starts) AS start
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM worded, (SELECT DISTINCT size FROM item_windows)
        WHERE NOT is_item
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM document_windows JOIN item_windows USING (size, run)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hit_words, 0) AS n_hit,
       coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
