-- Both builds at once, the old one with the sign -1 and the new one with +1, so that equal rows cancel in a sum.
WITH records AS (
    SELECT * REPLACE (nullif(song_id, '') AS song_id, nullif(artist_id, '') AS artist_id) FROM (
        SELECT *, unnest([-1, 1]) AS sign FROM song_catalog
        UNION ALL BY NAME
        SELECT *, 1 AS sign FROM catalog_updates
    )
), heard AS (
    SELECT *, -1 AS sign FROM plays WHERE file_day <= DATE '2020-12-31'
    UNION ALL
    SELECT *, 1 FROM plays WHERE file_day >= DATE '2020-11-01'
), best_records AS (
    SELECT sign, artist_name AS artist, title AS song, song_id, artist_id FROM records WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sign, artist_name, title ORDER BY song_id, artist_id) = 1
), stored AS (
    SELECT 'songs' AS table_name, song_id AS id, json_array(title, artist_id, year, duration + 0) AS fields, sign
    FROM records WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sign, song_id ORDER BY title, artist_id, year, duration) = 1
    UNION ALL
    SELECT 'artists', artist_id,
           json_array(artist_name, artist_location, artist_latitude + 0, artist_longitude + 0), sign
    FROM records WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sign, artist_id
                               ORDER BY artist_name, artist_location, artist_latitude, artist_longitude) = 1
    UNION ALL
    SELECT 'users', user_id, json_array(firstName, lastName, gender, level), sign FROM heard WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sign, user_id
                               ORDER BY ts DESC, itemInSession DESC, firstName, lastName, gender, level) = 1
    UNION ALL
    SELECT DISTINCT 'time', play_date::VARCHAR, json_array(start_time), sign FROM heard WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'songplays', play_date::VARCHAR,
           json_array(start_time, user_id, level, sessionId, location, userAgent, song_id, artist_id), sign
    FROM heard JOIN best_records USING (sign, artist, song)
)
SELECT table_name, id, sum(greatest(-surplus, 0))::BIGINT AS n_only_old, sum(greatest(surplus, 0))::BIGINT AS n_only_new
FROM (SELECT table_name, id, sum(sign) AS surplus FROM stored GROUP BY table_name, id, fields)
WHERE surplus <> 0
GROUP BY table_name, id
