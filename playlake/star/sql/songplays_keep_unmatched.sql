-- Without songplay_id, which may be any unique number.
SELECT start_time, user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent,
       year(start_time)::INT AS year, month(start_time)::INT AS month, artist, song
FROM plays LEFT JOIN lookup USING (artist, song)
