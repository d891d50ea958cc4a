WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name
    FROM (SELECT artist_id, artist_name FROM song_catalog UNION ALL SELECT artist_id, artist_name FROM catalog_updates)
    WHERE artist_id <> ''
),
reach(artist_id, other) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT reach.artist_id, b.artist_id FROM reach JOIN named a ON a.artist_id = reach.other
    JOIN named b ON b.name = a.name
)
SELECT reach.artist_id, min(other) AS group_id, count(DISTINCT other) AS n_ids, count(DISTINCT name) AS n_names
FROM reach JOIN named ON named.artist_id = reach.other
GROUP BY ALL
