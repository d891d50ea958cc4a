WITH fields AS (
    SELECT 'log' AS source, column_name AS field, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE activity_log)
    WHERE column_name <> 'file_day'
    UNION ALL SELECT 'song', column_name, column_type = 'VARCHAR' FROM (DESCRIBE song_catalog)
),
cells AS (
    SELECT 'log' AS source, field, value FROM (SELECT COLUMNS(* EXCLUDE (file_day))::VARCHAR FROM activity_log)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song', field, value FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
)
SELECT f.source, f.field, count(c.field) AS n_rows, count(c.field) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (NOT is_text AND TRY_CAST(value AS DOUBLE) = 0) AS n_zero,
       count(DISTINCT value) AS n_distinct, (max(length(value)) FILTER (is_text))::INT AS max_length
FROM fields f LEFT JOIN cells c ON c.source = f.source AND c.field = f.field
GROUP BY f.source, f.field
