WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, play_date AS day FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL)
)
SELECT *, n_day / n_month AS stickiness
FROM (SELECT play_date, count(*) FILTER (day = play_date) AS n_day,
             count(DISTINCT user_id) FILTER (day > play_date - 7) AS n_week, count(DISTINCT user_id) AS n_month,
             count(*) FILTER (first_day = play_date) AS n_new
      FROM (SELECT DISTINCT day AS play_date FROM active) JOIN active ON day BETWEEN play_date - 27 AND play_date
      GROUP BY play_date)
