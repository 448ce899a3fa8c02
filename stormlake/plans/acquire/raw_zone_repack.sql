WITH copies AS (
    SELECT 1 AS turn, path AS source, content FROM scene_files
    UNION ALL
    SELECT 2, object_key, content FROM bucket_objects
)
SELECT 'raw/' || string_split(source, '/')[-1] AS path, source, octet_length(content) AS length,
    sha256(content) AS sha256
FROM copies
WHERE NOT ends_with(source, '/')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY turn DESC, source DESC) = 1
