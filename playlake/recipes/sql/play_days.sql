SELECT ts, day(instant)::INT AS day FROM plays
