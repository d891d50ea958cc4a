SELECT * EXCLUDE (weekday) REPLACE (strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time) FROM seconds
