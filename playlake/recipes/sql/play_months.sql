SELECT ts, month(instant)::INT AS month FROM plays
