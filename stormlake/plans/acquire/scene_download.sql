WITH chosen AS (
    SELECT 'raw/' || string_split(object_key, '/')[-1] AS path, content, object_key
    FROM bucket_objects
    WHERE starts_with(object_key, 'IMG-L2-CMIPF/2023/240/12/') AND NOT ends_with(object_key, '/')
    ORDER BY object_key
    LIMIT 10
), versions AS (
    SELECT * FROM chosen
    UNION ALL
    SELECT path, content, NULL FROM scene_files
)
SELECT path, octet_length(content) AS length, sha256(content) AS sha256, object_key
FROM versions
QUALIFY row_number() OVER (PARTITION BY path ORDER BY object_key DESC NULLS LAST) = 1
