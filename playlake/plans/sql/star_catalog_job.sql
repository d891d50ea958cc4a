SELECT 'songs' AS table_name, song_id, title, nullif(s.artist_id, '') AS artist_id, year, duration
FROM json_songs s WHERE song_id <> ''
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, s.artist_id, year, duration) = 1
UNION ALL BY NAME
SELECT 'artists' AS table_name, artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM json_songs WHERE artist_id <> ''
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location, latitude, longitude) = 1
