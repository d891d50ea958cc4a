SELECT date_trunc('hour', instant) AS hour_start, level, count(*) FILTER (NOT late) AS n_plays,
       count(*) FILTER (late) AS n_late, coalesce(sum(length) FILTER (NOT late AND length > 0), 0) AS seconds
FROM (SELECT *, file_day - play_date > 2 AS late FROM plays WHERE ts IS NOT NULL)
GROUP BY ALL
