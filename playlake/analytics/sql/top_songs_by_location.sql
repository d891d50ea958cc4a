SELECT location, (row_number() OVER (PARTITION BY location ORDER BY n_plays DESC, song_id))::INT AS place, song_id,
       n_plays, (n_plays / sum(n_plays) OVER (PARTITION BY location))
       / (sum(n_plays) OVER (PARTITION BY song_id) / sum(n_plays) OVER ()) AS lift
FROM (SELECT location, song_id, count(*) AS n_plays FROM matched WHERE location <> '' GROUP BY ALL)
QUALIFY place <= 5
