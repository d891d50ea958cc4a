SELECT *, n_plays / sum(n_plays) OVER (PARTITION BY level) AS share
FROM (SELECT (dayofweek(instant) + 1)::INT AS weekday, hour(instant)::INT AS hour, level, count(*) AS n_plays,
             count(DISTINCT user_id) AS n_listeners, coalesce(sum(length) FILTER (length > 0), 0) / 3600 AS hours
      FROM plays WHERE ts IS NOT NULL GROUP BY ALL)
