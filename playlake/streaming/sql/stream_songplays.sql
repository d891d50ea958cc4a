-- Without songplay_id, which may be any unique number.
SELECT start_time, nullif(userId, '') AS user_id, level, song_id, artist_id, sessionId AS session_id, location,
       userAgent AS user_agent, year(start_time)::INT AS year, month(start_time)::INT AS month
FROM json_plays JOIN lookup USING (artist, song)
