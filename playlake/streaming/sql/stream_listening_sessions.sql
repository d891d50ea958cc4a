WITH pauses AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS after_pause
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(instant) AS start_time, max(instant) AS end_time, count(*) AS n_plays,
       count(*) FILTER (level = 'paid') AS n_paid
FROM (SELECT *, sum(after_pause::INT) OVER (PARTITION BY user_id ORDER BY ts) AS stretch FROM pauses)
GROUP BY user_id, stretch
