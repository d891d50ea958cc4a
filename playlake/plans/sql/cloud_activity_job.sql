-- Without songplay_id, which may be any unique number.
SELECT ts AS start_time, userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location,
       userAgent AS user_agent, year, month(epoch_ms(ts))::INT AS month
FROM json_plays JOIN json_songs ON song = title
WHERE in_dated_folder
