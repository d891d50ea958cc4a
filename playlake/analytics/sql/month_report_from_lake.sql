SELECT *, (sum(n_plays) OVER (ORDER BY play_date))::BIGINT AS n_plays_to_date
FROM (SELECT play_date, count(*) AS n_plays, count(*) FILTER (level = 'paid') AS n_paid,
             count(DISTINCT song_id) AS n_songs, count(DISTINCT user_id) AS n_listeners
      FROM matched WHERE year(play_date) = 2020 AND month(play_date) = 12 GROUP BY ALL)
