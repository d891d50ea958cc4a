SELECT play_date, count(*) AS n_plays, count(*) FILTER (n_both > 0) AS n_matched_both,
       sum(n_both)::BIGINT AS n_rows_both,
       count(*) FILTER (n_title > 0) AS n_matched_title, sum(n_title)::BIGINT AS n_rows_title,
       count(*) FILTER (n_both > 0) / count(*) AS match_rate
FROM (SELECT play_date,
             (SELECT count(*) FROM song_catalog WHERE artist_name = artist AND title = song) AS n_both,
             (SELECT count(*) FROM song_catalog WHERE title = song) AS n_title
      FROM plays)
GROUP BY play_date
