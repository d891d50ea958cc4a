SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
QUALIFY row_number() OVER (PARTITION BY artist_id
                           ORDER BY artist_name, artist_location, artist_latitude, artist_longitude) = 1
