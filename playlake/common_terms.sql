-- Terms that the definitions in the `sql` folders share. DuckDB sorts nulls last in both directions.
WITH RECURSIVE
logged AS (
    SELECT *, epoch_ms(ts) AS instant, date_trunc('second', epoch_ms(ts)) AS start_time,
           epoch_ms(ts)::DATE AS play_date, nullif(userId, '') AS user_id
    FROM activity_log
),
plays AS (SELECT * FROM logged WHERE page = 'NextSong'),
known AS (SELECT * FROM song_catalog WHERE song_id <> ''),
lookup AS (
    SELECT artist_name AS artist, title AS song, song_id, nullif(known.artist_id, '') AS artist_id FROM known
    QUALIFY row_number() OVER (PARTITION BY artist_name, title ORDER BY song_id, known.artist_id) = 1
),
matched AS (SELECT * FROM plays JOIN lookup USING (artist, song)),
fact AS (
    SELECT start_time, user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent,
           year(start_time)::INT AS year, month(start_time)::INT AS month
    FROM matched
),
numbered_fact AS (
    SELECT row_number() OVER (ORDER BY start_time, user_id, level, song_id, artist_id, session_id, location,
                              user_agent) - 1 AS songplay_id, *
    FROM fact
),
raw_fact AS (
    SELECT instant AS start_time, userId, level, song_id, artist_id, sessionId, artist_location, userAgent
    FROM plays JOIN song_catalog ON artist = artist_name AND song = title
),
song_dim AS (
    SELECT song_id, title, artist_id, year, duration FROM known
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
),
artist_dim AS (
    SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
           artist_longitude AS longitude
    FROM song_catalog WHERE artist_id <> ''
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location, latitude, longitude) = 1
),
latest_plays AS (
    SELECT * FROM plays
    QUALIFY row_number() OVER (PARTITION BY userId
                               ORDER BY ts DESC, itemInSession DESC, firstName, lastName, gender, level) = 1
),
user_dim AS (
    SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM latest_plays
    WHERE user_id IS NOT NULL
),
seconds AS (
    SELECT DISTINCT start_time, hour(instant)::INT AS hour, day(instant)::INT AS day, week(instant)::INT AS week,
           month(instant)::INT AS month, year(instant)::INT AS year, (dayofweek(instant) + 1)::INT AS weekday
    FROM plays
),
time_dim AS (SELECT * FROM seconds WHERE start_time IS NOT NULL),
song_versions AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artist_versions AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM song_catalog WHERE artist_id IS NOT NULL
),
user_versions AS (SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL),
first_deliveries AS (SELECT * EXCLUDE (file_day), min(file_day) AS first_file_day FROM logged GROUP BY ALL),

-- The raw JSON. `j` is null unless the text is one JSON object.
line_objects AS (
    SELECT path, line, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j
    FROM log_lines WHERE regexp_matches(line, '\S')
),
json_events AS (
    SELECT path, line, j IS NOT NULL AS parsed,
           j ->> 'artist' AS artist,
           j ->> 'auth' AS auth,
           j ->> 'firstName' AS firstName,
           j ->> 'gender' AS gender,
           CASE WHEN json_type(j, 'itemInSession') IN ('BIGINT', 'UBIGINT')
                THEN (j ->> 'itemInSession')::BIGINT END AS itemInSession,
           j ->> 'lastName' AS lastName,
           CASE WHEN json_type(j, 'length') <> 'VARCHAR' THEN TRY_CAST(j ->> 'length' AS DOUBLE) END AS length,
           j ->> 'level' AS level,
           j ->> 'location' AS location,
           j ->> 'method' AS method,
           j ->> 'page' AS page,
           CASE WHEN json_type(j, 'registration') <> 'VARCHAR'
                THEN TRY_CAST(j ->> 'registration' AS DOUBLE) END AS registration,
           CASE WHEN json_type(j, 'sessionId') IN ('BIGINT', 'UBIGINT')
                THEN (j ->> 'sessionId')::BIGINT END AS sessionId,
           j ->> 'song' AS song,
           CASE WHEN json_type(j, 'status') IN ('BIGINT', 'UBIGINT') THEN (j ->> 'status')::BIGINT END AS status,
           CASE WHEN json_type(j, 'ts') IN ('BIGINT', 'UBIGINT') THEN (j ->> 'ts')::BIGINT END AS ts,
           j ->> 'userAgent' AS userAgent,
           j ->> 'userId' AS userId
    FROM line_objects
),
json_plays AS (
    SELECT *, date_trunc('second', epoch_ms(ts)) AS start_time,
           regexp_full_match(path, 'log-data/[^/]*/[^/]*/[^/]*\.json') AS in_dated_folder
    FROM json_events WHERE page = 'NextSong'
),
file_objects AS (
    SELECT path, NOT regexp_matches(body, '\S') AS blank,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM song_files
),
json_song_files AS (
    SELECT path, blank, j IS NOT NULL AS parsed,
           j ->> 'song_id' AS song_id,
           j ->> 'title' AS title,
           j ->> 'artist_id' AS artist_id,
           j ->> 'artist_name' AS artist_name,
           j ->> 'artist_location' AS artist_location,
           CASE WHEN json_type(j, 'artist_latitude') <> 'VARCHAR'
                THEN TRY_CAST(j ->> 'artist_latitude' AS DOUBLE) END AS artist_latitude,
           CASE WHEN json_type(j, 'artist_longitude') <> 'VARCHAR'
                THEN TRY_CAST(j ->> 'artist_longitude' AS DOUBLE) END AS artist_longitude,
           CASE WHEN json_type(j, 'duration') <> 'VARCHAR' THEN TRY_CAST(j ->> 'duration' AS DOUBLE) END AS duration,
           CASE WHEN json_type(j, 'year') IN ('BIGINT', 'UBIGINT') THEN (j ->> 'year')::BIGINT END AS year,
           CASE WHEN json_type(j, 'num_songs') IN ('BIGINT', 'UBIGINT')
                THEN (j ->> 'num_songs')::BIGINT END AS num_songs
    FROM file_objects
),
json_songs AS (SELECT * EXCLUDE (path, blank, parsed) FROM json_song_files WHERE NOT blank),
json_lookup AS (
    SELECT artist_name AS artist, title AS song, song_id, nullif(json_songs.artist_id, '') AS artist_id
    FROM json_songs WHERE song_id <> ''
    QUALIFY row_number() OVER (PARTITION BY artist_name, title ORDER BY song_id, json_songs.artist_id) = 1
)
