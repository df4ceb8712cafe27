WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM document_terms GROUP BY doc_id, term
),
corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
),
norms AS (
    SELECT doc_id, 100 - 90 + 90 * sum(tf) * n_documents // n_terms AS m
    FROM postings, corpus
    GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, corpus
    GROUP BY term, n_documents
),
scored AS (
    SELECT item_id, doc_id,
           CAST(sum(w * (1000000000 * tf // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
