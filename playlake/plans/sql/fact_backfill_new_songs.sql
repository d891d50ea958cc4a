WITH delivered AS (
    SELECT artist_name AS artist, title AS song, song_id, artist_id, file_day AS matched_on
    FROM catalog_updates WHERE song_id <> ''
    QUALIFY row_number() OVER (PARTITION BY artist_name, title ORDER BY file_day, song_id, artist_id) = 1
)
SELECT start_time, user_id, level, song_id, nullif(artist_id, '') AS artist_id, sessionId AS session_id, location,
       userAgent AS user_agent, year(start_time)::INT AS year, month(start_time)::INT AS month, matched_on
FROM (SELECT * FROM plays ANTI JOIN lookup USING (artist, song)) JOIN delivered USING (artist, song)
