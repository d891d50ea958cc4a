SELECT artist, song, count(*) AS n_judged, count(*) FILTER (gap < 500 * length) AS n_skipped,
       count(*) FILTER (gap < 500 * length) / count(*) AS skip_rate
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id, sessionId ORDER BY ts
                              RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts AS gap
      FROM plays WHERE user_id IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL)
WHERE gap IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length > 0
GROUP BY ALL
