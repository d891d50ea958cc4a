SELECT ts, hour(instant)::INT AS hour FROM plays
