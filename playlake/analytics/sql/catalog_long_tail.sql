WITH placed AS (
    SELECT n, (100 * (row_number() OVER (ORDER BY n DESC) - 1) // count(*) OVER () + 1)::INT AS percentile
    FROM (SELECT song_id, count(page) AS n FROM song_dim LEFT JOIN matched USING (song_id) GROUP BY ALL)
)
SELECT *, sum(n_plays) OVER (ORDER BY percentile) / nullif(sum(n_plays) OVER (), 0) AS cumulative_share
FROM (SELECT percentile, count(*) AS n_songs, count(*) FILTER (n = 0) AS n_unplayed, sum(n)::BIGINT AS n_plays
      FROM placed GROUP BY ALL)
