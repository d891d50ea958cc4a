WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week
          FROM logged WHERE user_id IS NOT NULL AND registration IS NOT NULL GROUP BY user_id)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_size, count(*) AS n_active,
       count(*) / cohort_size AS retention
FROM cohorts JOIN (SELECT DISTINCT user_id, date_trunc('week', play_date)::DATE AS week FROM plays) USING (user_id)
WHERE week >= cohort_week
GROUP BY cohort_week, week, cohort_size
