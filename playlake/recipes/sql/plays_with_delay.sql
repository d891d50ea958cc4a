SELECT userId, sessionId, ts, artist, song, file_day, (file_day - play_date)::INT AS days_late FROM plays
