SELECT f.start_time, t.hour, t.weekday, f.user_id, u.gender, u.level AS current_level, f.level, f.song_id, s.title,
       s.year AS release_year, s.duration, f.artist_id, a.name AS artist_name
FROM fact f
LEFT JOIN time_dim t ON t.start_time = f.start_time
LEFT JOIN user_dim u ON u.user_id = f.user_id
LEFT JOIN song_dim s ON s.song_id = f.song_id
LEFT JOIN artist_dim a ON a.artist_id = f.artist_id
