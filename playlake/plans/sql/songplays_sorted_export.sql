SELECT userId, sessionId, count(*) AS n_rows, min(place) AS first_position
FROM (SELECT *, row_number() OVER (ORDER BY userId NULLS FIRST, sessionId NULLS FIRST) AS place FROM raw_fact)
GROUP BY ALL
