SELECT userId, sessionId, ts, artist, song, song_id, artist_id
FROM plays JOIN song_catalog ON artist = artist_name AND song = title
