SELECT user_id, count(*) OVER own AS n_plays, min(instant) OVER own AS first_play_time, instant AS last_play_time,
       level, artist AS last_artist, song AS last_song
FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, itemInSession DESC, level, artist, song) = 1
