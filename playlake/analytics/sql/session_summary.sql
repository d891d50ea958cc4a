SELECT user_id, sessionId AS session_id, min(instant) AS start_time, max(instant) AS end_time, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays, count(DISTINCT artist) FILTER (page = 'NextSong') AS n_artists,
       first(page ORDER BY instant, itemInSession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY instant, itemInSession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT user_id, sessionId, instant, itemInSession, page, artist, song FROM logged
      WHERE user_id IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL)
GROUP BY ALL
