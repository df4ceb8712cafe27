WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sought AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
    WHERE doc_id IS NOT NULL
),
runs AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS run
    FROM placed, (SELECT DISTINCT width FROM sought)
    WINDOW ahead AS (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN sought USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
