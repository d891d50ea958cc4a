-- Every user's standing at the end of every week that follows closely on an event, and the changes between them.
WITH seen AS (
    SELECT user_id, ts, level, date_trunc('week', instant)::DATE AS week FROM logged
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND level IN ('free', 'paid')
), weeks AS (
    SELECT DISTINCT week + 7 * later::INT AS week_start FROM (SELECT DISTINCT week FROM seen), range(5) AS r(later)
    WHERE week_start <= (SELECT max(week) FROM seen)
), standings AS (
    SELECT user_id, week_start, level, level = 'paid' AND week >= week_start - 21 AS closing
    FROM weeks JOIN seen ON week <= week_start
    QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY ts DESC, level DESC) = 1
), changes AS (
    SELECT *, lag(closing, 1, false) OVER earlier AS opening, count_if(closing) OVER earlier > 1 AS again
    FROM standings
    WINDOW earlier AS (PARTITION BY user_id ORDER BY week_start)
)
SELECT week_start,
       count(*) FILTER (opening) AS n_opening,
       count(*) FILTER (closing AND NOT opening AND NOT again) AS n_new,
       count(*) FILTER (closing AND NOT opening AND again) AS n_returned,
       count(*) FILTER (opening AND NOT closing AND level = 'free') AS n_downgraded,
       count(*) FILTER (opening AND NOT closing AND level = 'paid') AS n_lapsed,
       count(*) FILTER (closing) AS n_closing
FROM changes
WHERE opening OR closing
GROUP BY week_start
