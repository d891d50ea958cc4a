WITH newest AS (
    SELECT song_id, title, artist_id, year, duration, file_day FROM catalog_updates WHERE song_id <> ''
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_day DESC, title, artist_id, year, duration) = 1
)
SELECT n.* EXCLUDE (file_day),
       CASE WHEN s.song_id IS NULL THEN 'inserted'
            WHEN n.title IS DISTINCT FROM s.title OR n.artist_id IS DISTINCT FROM s.artist_id
              OR n.year IS DISTINCT FROM s.year OR n.duration IS DISTINCT FROM s.duration THEN 'updated'
            ELSE 'unchanged' END AS change,
       n.file_day AS updated_on
FROM newest n LEFT JOIN song_dim s ON s.song_id = n.song_id
UNION ALL
SELECT *, 'unchanged', NULL FROM song_dim ANTI JOIN newest USING (song_id)
