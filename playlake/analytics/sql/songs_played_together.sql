WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS n
    FROM (SELECT DISTINCT user_id, sessionId, song_id FROM matched WHERE user_id IS NOT NULL AND sessionId IS NOT NULL)
)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
       count(*) / sqrt(a.n * b.n) AS cosine
FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.sessionId = b.sessionId AND a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.n, b.n
HAVING count(*) >= 5
