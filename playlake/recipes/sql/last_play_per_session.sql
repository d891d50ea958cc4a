SELECT userId, sessionId, ts, artist, song FROM plays
QUALIFY row_number() OVER (PARTITION BY userId, sessionId ORDER BY ts DESC, itemInSession DESC, artist, song) = 1
