SELECT artist, song, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       EXISTS (FROM known WHERE artist_name = artist) AS artist_known,
       EXISTS (FROM known WHERE title = song) AS title_known
FROM plays ANTI JOIN lookup USING (artist, song)
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
