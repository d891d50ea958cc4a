WITH daily AS (
    SELECT *, NULL::DATE AS valid_from FROM song_dim
    UNION ALL
    SELECT song_id, title, artist_id, year, duration, file_day FROM catalog_updates WHERE song_id <> ''
    QUALIFY row_number() OVER (PARTITION BY song_id, file_day ORDER BY title, artist_id, year, duration) = 1
),
changes AS (
    SELECT * FROM daily
    WINDOW w AS (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR title IS DISTINCT FROM lag(title) OVER w OR artist_id IS DISTINCT FROM lag(artist_id) OVER w
         OR year IS DISTINCT FROM lag(year) OVER w OR duration IS DISTINCT FROM lag(duration) OVER w
)
SELECT song_id, (row_number() OVER w)::INT AS version, title, artist_id, year, duration, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY song_id ORDER BY valid_from NULLS FIRST)
