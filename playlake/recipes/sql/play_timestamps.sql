SELECT ts, instant AS start_time FROM plays
