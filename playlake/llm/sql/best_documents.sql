-- Each benchmark item's 20 best documents by BM25 in fixed point, with k1 = 1.2 and b = 0.25.
WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM document_terms
), lengths AS (
    SELECT doc_id, 100 - 25 + (25 * count(*) * n_docs) // n_terms AS m
    FROM document_terms, corpus
    GROUP BY doc_id, n_docs, n_terms
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM document_terms GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus
    GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM item_terms JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
