SELECT userId, sessionId, ts AS start_time, ts + length * 1000 AS end_time FROM plays
