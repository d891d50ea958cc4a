SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level, instant AS last_play_time, first_file_day
FROM latest_plays JOIN (SELECT user_id, min(file_day) AS first_file_day FROM plays GROUP BY ALL) USING (user_id)
