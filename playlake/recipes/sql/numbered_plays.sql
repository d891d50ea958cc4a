SELECT row_number() OVER (ORDER BY ts, userId, sessionId, artist, song) - 1 AS play_id, ts, userId, sessionId, artist,
       song
FROM plays
