WITH charts AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, song_id))::INT AS place,
           song_id, n_plays
    FROM (SELECT date_trunc('week', play_date)::DATE AS week_start, song_id, count(*) AS n_plays
          FROM matched WHERE ts IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 100
)
SELECT *,
       (SELECT place FROM charts p WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_place,
       (SELECT count(*) FROM charts p
        WHERE p.song_id = c.song_id AND p.week_start <= c.week_start)::INT AS weeks_on_chart
FROM charts c
