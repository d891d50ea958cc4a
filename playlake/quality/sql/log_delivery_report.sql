SELECT file_day, n_rows, count(first_file_day) AS n_new, n_rows - count(first_file_day) AS n_repeats,
       count(first_file_day) - count(ts) AS n_no_ts, count(*) FILTER (play_date < file_day) AS n_late,
       greatest(max(file_day - play_date), 0)::INT AS max_days_late
FROM (SELECT file_day, count(*) AS n_rows FROM activity_log GROUP BY ALL)
LEFT JOIN first_deliveries ON first_file_day = file_day
GROUP BY file_day, n_rows
