SELECT u.gender, u.level AS current_level, f.level AS play_level, count(*) AS n_plays,
       count(DISTINCT user_id) AS n_listeners
FROM fact f JOIN user_dim u USING (user_id)
GROUP BY ALL
