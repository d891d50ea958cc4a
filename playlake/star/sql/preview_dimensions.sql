SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY key_value NULLS FIRST))::INT AS row_no,
       key_value
FROM (SELECT 'songs' AS table_name, song_id AS key_value FROM song_versions
      UNION ALL SELECT 'artists', artist_id FROM artist_versions
      UNION ALL SELECT 'users', userId FROM user_versions
      UNION ALL SELECT 'times', strftime(start_time, '%Y-%m-%d %H:%M:%S') FROM seconds)
QUALIFY row_no <= 5
