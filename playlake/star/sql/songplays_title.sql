SELECT row_number() OVER (ORDER BY ts, userId, level, song_id, artist_id, sessionId, location, userAgent, year) - 1
       AS songplay_id,
       ts AS start_time, userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location,
       userAgent AS user_agent, year, month(instant)::INT AS month
FROM plays JOIN song_catalog ON song = title
