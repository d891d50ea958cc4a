SELECT *, n_rows AS n_keys
FROM (SELECT 'users' AS table_name, count(DISTINCT nullif(userId, '')) AS n_rows FROM json_plays
      UNION ALL SELECT 'time', count(DISTINCT start_time) FROM json_plays
      UNION ALL SELECT 'songplays', count(*) FROM json_plays JOIN json_lookup USING (artist, song))
