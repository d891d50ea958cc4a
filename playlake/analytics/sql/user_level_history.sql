WITH instants AS (
    SELECT user_id, instant, max(level) AS level FROM plays
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
),
changes AS (SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY instant) AS changed
            FROM instants),
versions AS (SELECT *, (sum(changed::INT) OVER (PARTITION BY user_id ORDER BY instant))::INT AS version FROM changes)
SELECT user_id, version, level, min(instant) AS valid_from,
       lead(min(instant)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS n_plays
FROM versions
GROUP BY user_id, version, level
