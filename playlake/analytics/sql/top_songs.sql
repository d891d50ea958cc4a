SELECT song_id, title, name AS artist_name, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners
FROM fact JOIN song_dim USING (song_id) LEFT JOIN artist_dim ON artist_dim.artist_id = fact.artist_id
GROUP BY ALL
ORDER BY n_plays DESC, song_id, artist_name
LIMIT 10
