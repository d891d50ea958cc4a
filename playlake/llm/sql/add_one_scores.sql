-- What word counts alone say about each document: all of language_model_scores but the sampled model's own score.
WITH texts AS (
    SELECT doc_id,
           -- The CRC-32 of the decimal id, one bit at a time.
           xor(list_reduce(
               flatten(list_transform(string_split(doc_id::VARCHAR, ''),
                                      lambda c: [ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295
           ), 4294967295) % 7 IS NOT DISTINCT FROM 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    -- No word holds a space, so one can stand for the end.
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
