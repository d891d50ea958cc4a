SELECT CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, level, count(*) AS n_plays,
       count(DISTINCT song_id) AS n_songs, coalesce(sum(duration) FILTER (duration > 0), 0) / 3600 AS hours
FROM matched JOIN song_dim USING (song_id)
GROUP BY ALL
