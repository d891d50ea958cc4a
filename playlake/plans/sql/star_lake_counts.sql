SELECT *, n_rows AS n_keys
FROM (SELECT 'songs' AS table_name, count(*) AS n_rows FROM song_dim
      UNION ALL SELECT 'artists', count(*) FROM artist_dim
      UNION ALL SELECT 'users', count(*) FROM user_dim
      UNION ALL SELECT 'time', count(*) FROM time_dim
      UNION ALL SELECT 'songplays', count(*) FROM fact)
