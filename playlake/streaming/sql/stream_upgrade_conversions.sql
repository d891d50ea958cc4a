SELECT v.user_id, v.instant AS view_time, min(p.instant) AS paid_time, count(p.ts) > 0 AS converted
FROM logged v
LEFT JOIN plays p ON p.user_id = v.user_id AND p.level = 'paid' AND p.ts > v.ts AND p.ts <= v.ts + 3600000
WHERE v.page = 'Upgrade' AND v.level = 'free' AND v.user_id IS NOT NULL AND v.ts IS NOT NULL
GROUP BY ALL
