SELECT row_number() OVER (ORDER BY start_time, userId, level, song_id, artist_id, sessionId, artist_location,
                          userAgent) - 1 AS songplay_id, *
FROM raw_fact
