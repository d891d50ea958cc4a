SELECT sessionId AS session_id, max(item) AS last_item, count(*) AS n_present, max(item) - count(*) + 1 AS n_missing,
       min(expected) FILTER (item <> expected) AS first_missing
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId ORDER BY item) - 1 AS expected
      FROM (SELECT DISTINCT sessionId, itemInSession AS item FROM activity_log
            WHERE sessionId IS NOT NULL AND itemInSession >= 0))
GROUP BY sessionId
HAVING max(item) >= count(*)
