WITH used AS (
    SELECT 'songs' AS dimension, song_id AS id FROM fact
    UNION ALL SELECT 'artists', artist_id FROM fact
    UNION ALL SELECT 'users', user_id FROM fact
    UNION ALL SELECT 'time', start_time::VARCHAR FROM fact
),
listed AS (
    SELECT dimension, id, count(*) AS size
    FROM (SELECT 'songs' AS dimension, song_id AS id FROM song_dim
          UNION ALL SELECT 'artists', artist_id FROM artist_dim
          UNION ALL SELECT 'users', user_id FROM user_dim
          UNION ALL SELECT 'time', start_time::VARCHAR FROM time_dim)
    GROUP BY ALL
),
joined AS (SELECT * FROM used LEFT JOIN listed USING (dimension, id))
SELECT name AS dimension,
       (SELECT count(*) FROM joined WHERE dimension = name AND id IS NULL) AS n_facts_keyless,
       (SELECT count(id) FROM joined WHERE dimension = name AND size IS NULL) AS n_facts_orphaned,
       (SELECT count(*) FROM joined WHERE dimension = name AND size > 1) AS n_facts_ambiguous,
       (SELECT count(*) FROM listed ANTI JOIN used USING (dimension, id) WHERE dimension = name) AS n_keys_unused
FROM (VALUES ('songs'), ('artists'), ('users'), ('time')) AS dimensions(name)
