SELECT ['day', 'month', 'year', 'all'][bit_count(grouping(year, month, day)) + 1] AS grain, year, month, day,
       grouping(level) = 1 AS all_levels, level, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs,
       count(DISTINCT user_id) AS n_listeners
FROM (SELECT *, day(start_time)::INT AS day FROM fact WHERE start_time IS NOT NULL)
GROUP BY ROLLUP (year, month, day), ROLLUP (level)
HAVING count(*) > 0
