WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM song_catalog),
cells AS (
    SELECT 'song' AS kind, song_id AS id, field, value FROM texts
    UNPIVOT INCLUDE NULLS (value FOR field IN (title, artist_id, year, duration))
    UNION ALL
    SELECT 'artist', artist_id, field, value FROM texts
    UNPIVOT INCLUDE NULLS (value FOR field IN (artist_name, artist_location, artist_latitude, artist_longitude))
)
SELECT kind, id, field, count(*) AS n_values, sum(n)::BIGINT AS n_records, max(n) AS n_majority
FROM (SELECT kind, id, field, value, count(*) AS n FROM cells WHERE id <> '' GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
