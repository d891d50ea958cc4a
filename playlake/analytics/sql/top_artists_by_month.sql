SELECT year, month, (row_number() OVER (PARTITION BY year, month ORDER BY n_plays DESC, artist_id))::INT AS place,
       artist_id, name, n_plays, n_songs, n_listeners, n_plays / sum(n_plays) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month, artist_id, name, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs,
             count(DISTINCT user_id) AS n_listeners
      FROM fact JOIN artist_dim USING (artist_id) WHERE start_time IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
