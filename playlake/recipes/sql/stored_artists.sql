SELECT * FROM artist_dim
