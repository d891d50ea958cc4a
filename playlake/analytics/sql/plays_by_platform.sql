SELECT *, n_plays / sum(n_plays) OVER (PARTITION BY level) AS share
FROM (SELECT coalesce(nullif(trim(regexp_extract(userAgent, '\(([^;)]*)[;)]', 1), ' '), ''), 'unknown') AS platform,
             level, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners, count(DISTINCT userAgent) AS n_agents
      FROM plays GROUP BY ALL)
