-- Without songplay_id, which may be any unique number.
SELECT epoch_ms(ts) AS start_time, userId, level, song_id, artist_id, sessionId, artist_location, userAgent
FROM json_plays JOIN json_songs ON artist = artist_name AND song = title
