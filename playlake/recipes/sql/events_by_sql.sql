SELECT page, level, count(*) AS n_events FROM activity_log GROUP BY ALL
