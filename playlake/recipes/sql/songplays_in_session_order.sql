SELECT * FROM raw_fact ORDER BY userId NULLS FIRST, sessionId NULLS FIRST
