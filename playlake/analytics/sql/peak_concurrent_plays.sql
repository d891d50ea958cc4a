WITH spans AS (
    SELECT userId, sessionId, ts, ts + ceil(max(length))::BIGINT * 1000 AS ends
    FROM plays WHERE ts IS NOT NULL AND length > 0 AND length <= 86400 GROUP BY userId, sessionId, ts
),
starts AS (
    SELECT s.ts, epoch_ms(s.ts)::DATE AS play_date, s.n, count(*) AS running
    FROM (SELECT ts, count(*) AS n FROM spans GROUP BY ts) s JOIN spans ON spans.ts <= s.ts AND s.ts < spans.ends
    GROUP BY ALL
)
SELECT play_date, sum(n)::BIGINT AS n_plays, max(running) AS peak,
       epoch_ms(first(ts ORDER BY running DESC, ts)) AS peak_time
FROM starts
GROUP BY play_date
