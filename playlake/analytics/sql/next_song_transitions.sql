WITH steps AS (
    SELECT song_id, lead(song_id) OVER (PARTITION BY user_id, sessionId ORDER BY ts, song_id) AS next_song_id
    FROM (SELECT DISTINCT user_id, sessionId, ts, song_id FROM matched
          WHERE user_id IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL)
)
SELECT song_id, (row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, next_song_id))::INT AS place,
       next_song_id, count(*) AS n_transitions, count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability
FROM steps WHERE song_id <> next_song_id
GROUP BY song_id, next_song_id
QUALIFY place <= 3
