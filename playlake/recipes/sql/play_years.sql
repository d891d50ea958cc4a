SELECT ts, year(instant)::INT AS year FROM plays
