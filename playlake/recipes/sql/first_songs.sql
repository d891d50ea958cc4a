SELECT * FROM song_dim ORDER BY song_id LIMIT 5
