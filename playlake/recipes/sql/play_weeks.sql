SELECT ts, week(instant)::INT AS week FROM plays
