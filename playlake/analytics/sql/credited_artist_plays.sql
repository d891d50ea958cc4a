WITH credited AS (
    SELECT artist, n, performer, count(*) OVER (PARTITION BY artist) AS size
    FROM (SELECT DISTINCT artist, n, trim(unnest(string_split(artist, ';')), ' ') AS performer
          FROM (SELECT artist, count(*) AS n FROM plays GROUP BY ALL))
    WHERE performer <> ''
)
SELECT performer, sum(n)::BIGINT AS n_plays, coalesce(sum(n) FILTER (size > 1), 0)::BIGINT AS n_joint,
       sum(n / size) AS play_share,
       (SELECT count(DISTINCT b.performer) - 1 FROM credited a JOIN credited b USING (artist)
        WHERE a.performer = c.performer) AS n_partners
FROM credited c
GROUP BY performer
