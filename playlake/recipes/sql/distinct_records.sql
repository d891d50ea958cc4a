SELECT DISTINCT song_id, title, artist_id, artist_name, artist_location, artist_latitude, artist_longitude, duration,
       year, num_songs
FROM song_catalog
