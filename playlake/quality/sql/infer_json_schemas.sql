WITH objects AS (SELECT 'log' AS source, j FROM line_objects UNION ALL SELECT 'song', j FROM file_objects),
cells AS (SELECT source, j, unnest(json_keys(j)) AS field FROM objects),
typed AS (
    SELECT source, field,
           CASE json_type(j, '$."' || field || '"')
                WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
                WHEN 'VARCHAR' THEN CASE WHEN (j ->> ('$."' || field || '"')) <> '' THEN 'string' END END AS kind
    FROM cells
)
SELECT source, field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
       CASE source
            WHEN 'log' THEN field <> 'file_day' AND field IN (SELECT column_name FROM (DESCRIBE activity_log))
            ELSE field IN (SELECT column_name FROM (DESCRIBE song_catalog)) END AS declared
FROM typed
GROUP BY source, field
