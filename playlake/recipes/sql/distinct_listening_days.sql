SELECT DISTINCT userId, play_date FROM plays
