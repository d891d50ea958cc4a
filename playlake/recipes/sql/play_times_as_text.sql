SELECT ts, strftime(instant, '%Y-%m-%d %H:%M:%S') AS start_time FROM plays
