SELECT * FROM song_versions ORDER BY song_id NULLS FIRST
