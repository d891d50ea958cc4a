SELECT ts, (dayofweek(instant) + 1)::INT AS weekday FROM plays
