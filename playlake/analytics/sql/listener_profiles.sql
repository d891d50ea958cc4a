WITH streaks AS (
    SELECT user_id, count(*) AS n
    FROM (SELECT user_id, play_date - (row_number() OVER (PARTITION BY user_id ORDER BY play_date))::INT AS streak
          FROM (SELECT DISTINCT user_id, play_date FROM plays WHERE ts IS NOT NULL))
    GROUP BY user_id, streak
),
favourites AS (
    SELECT user_id, artist AS favourite_artist, count(*) AS n FROM plays WHERE artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT p.user_id, count(*) AS n_plays, count(DISTINCT sessionId) AS n_sessions,
       count(DISTINCT play_date)::INT AS n_days,
       (SELECT coalesce(max(n), 0) FROM streaks s WHERE s.user_id = p.user_id)::INT AS longest_streak,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share, favourite_artist, coalesce(f.n, 0) AS favourite_plays
FROM plays p LEFT JOIN favourites f ON f.user_id = p.user_id
WHERE p.user_id IS NOT NULL
GROUP BY p.user_id, favourite_artist, f.n
