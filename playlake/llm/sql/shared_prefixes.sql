-- The trie of the conversations, each rebuilt from the head of the first of its hundred and its own later turns.
WITH originals AS (
    SELECT conv_id,
           list({'role': coalesce(role, ''), 'text': coalesce(text, '')}
                ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS turns,
           -- The CRC-32 of the decimal id, one bit at a time.
           xor(list_reduce(
               flatten(list_transform(string_split(conv_id::VARCHAR, ''),
                                      lambda c: [ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295
           ), 4294967295) % 6 AS h
    FROM conversations
    WHERE conv_id IS NOT NULL
    GROUP BY conv_id
), rebuilt AS (
    SELECT own.conv_id, list_concat(base.turns[1:own.h], own.turns[own.h + 1:]) AS turns
    FROM originals AS own
    LEFT JOIN originals AS base ON base.conv_id = own.conv_id - own.conv_id % 100
), memberships AS (
    SELECT conv_id, depth, turns[1:depth] AS prefix, depth = len(turns) AS ends_here
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM rebuilt)
), trie AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs, bool_and(ends_here) AS is_leaf,
           (count(*) - 1) * coalesce(length(prefix[-1].text), 0) AS saved,
           coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends_here), '') AS enders
    FROM memberships
    GROUP BY prefix, depth
), subtrees AS (
    SELECT prefix[1:top] AS prefix, count_if(depth = top + 1)::BIGINT AS n_children,
           count_if(is_leaf)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM trie)
    GROUP BY 1
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children, n_leaves, saved_tokens,
       sha256(node.enders) AS ends_sha256
FROM trie AS node
JOIN subtrees USING (prefix)
LEFT JOIN trie AS parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[1:node.depth - 1]
