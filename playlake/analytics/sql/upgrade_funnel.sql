WITH free AS (
    SELECT user_id, min(ts) AS free_at FROM plays WHERE level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
viewed AS (
    SELECT user_id, min(ts) AS viewed_at FROM logged JOIN free USING (user_id) WHERE page = 'Upgrade' AND ts > free_at
    GROUP BY ALL
),
paid AS (
    SELECT user_id, min(ts) AS paid_at FROM plays JOIN viewed USING (user_id) WHERE level = 'paid' AND ts > viewed_at
    GROUP BY ALL
)
SELECT date_trunc('week', epoch_ms(free_at))::DATE AS week_start, count(*) AS n_free, count(viewed_at) AS n_viewed,
       count(paid_at) AS n_paid, avg(paid_at - free_at) / 3600000 AS mean_hours_to_paid
FROM free LEFT JOIN viewed USING (user_id) LEFT JOIN paid USING (user_id)
GROUP BY ALL
