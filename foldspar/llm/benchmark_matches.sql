-- Each benchmark item's ten best documents by BM25 in whole numbers, with k1 = 0.8 and b = 0.9.
WITH texts AS (
    SELECT doc_id AS id, true AS is_document, text FROM documents
    UNION ALL
    SELECT item_id, false, text FROM benchmark
), words AS (
    SELECT id, is_document,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           )) AS term
    FROM texts
), corpus AS (
    SELECT count(DISTINCT id) AS n_docs, count(*) AS n_terms FROM words WHERE is_document
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
           (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM words
    WHERE is_document
    GROUP BY id, term
), scores AS (
    SELECT item_id, doc_id,
           sum(
               floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)))
           )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM words WHERE NOT is_document) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
