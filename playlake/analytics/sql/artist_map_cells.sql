SELECT CASE WHEN on_earth THEN floor(latitude / 5) * 5 END::INT AS cell_latitude,
       CASE WHEN on_earth THEN floor(longitude / 5) * 5 END::INT AS cell_longitude,
       count(DISTINCT artist_id) AS n_artists, count(song_id) AS n_plays
FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_earth FROM artist_dim)
LEFT JOIN matched USING (artist_id)
GROUP BY ALL
