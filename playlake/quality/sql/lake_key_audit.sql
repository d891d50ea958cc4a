WITH keys AS (
    SELECT 'songs' AS dimension, song_id AS id FROM song_versions
    UNION ALL SELECT 'artists', artist_id FROM artist_versions
    UNION ALL SELECT 'users', userId FROM user_versions
),
sizes AS (SELECT dimension, id, count(*) AS n FROM keys WHERE id IS NOT NULL GROUP BY ALL),
partners AS (
    SELECT dimension, coalesce(n, 0) AS n
    FROM (SELECT 'songs' AS dimension, song_id AS id FROM raw_fact
          UNION ALL SELECT 'artists', artist_id FROM raw_fact
          UNION ALL SELECT 'users', userId FROM raw_fact)
    LEFT JOIN sizes USING (dimension, id)
)
SELECT name AS dimension,
       (SELECT count(*) FROM keys WHERE dimension = name) AS n_rows,
       (SELECT count(*) FROM sizes WHERE dimension = name) AS n_keys,
       (SELECT count(*) FROM sizes WHERE dimension = name AND n > 1) AS n_repeated_keys,
       (SELECT count(*) FROM partners WHERE dimension = name AND n = 0) AS n_facts_unjoined,
       (SELECT count(*) FROM partners WHERE dimension = name AND n > 1) AS n_facts_ambiguous,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM partners WHERE dimension = name) AS n_facts_joined
FROM (VALUES ('songs'), ('artists'), ('users')) AS dimensions(name)
