SELECT * FROM artist_versions
