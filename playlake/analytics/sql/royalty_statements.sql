WITH heard AS (
    SELECT year(play_date)::INT AS year, month(play_date)::INT AS month, user_id, artist_id, count(*) AS n
    FROM first_deliveries LEFT JOIN lookup USING (artist, song)
    WHERE page = 'NextSong' AND level = 'paid' AND ts IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
),
fees AS (SELECT year, month, 1000 * count(DISTINCT user_id) AS money FROM heard GROUP BY ALL),
-- A payer of null stands for the month's pool.
claims AS (
    SELECT *, sum(n) OVER (PARTITION BY year, month, payer) AS total
    FROM (SELECT year, month, user_id AS payer, artist_id, n, 1000 AS money FROM heard
          UNION ALL
          SELECT year, month, NULL, artist_id, sum(n), money FROM heard JOIN fees USING (year, month)
          GROUP BY year, month, artist_id, money)
),
paid AS (
    SELECT *, money * n // total + (row_number() OVER (PARTITION BY year, month, payer
                                                       ORDER BY money * n % total DESC, artist_id)
                                    <= money - sum(money * n // total) OVER (PARTITION BY year, month, payer))::INT AS cents
    FROM claims
)
SELECT year, month, artist_id, sum(n) FILTER (payer IS NULL)::BIGINT AS n_plays,
       sum(cents) FILTER (payer IS NULL)::BIGINT AS pooled_cents,
       sum(cents) FILTER (payer IS NOT NULL)::BIGINT AS listener_cents
FROM paid
GROUP BY ALL
