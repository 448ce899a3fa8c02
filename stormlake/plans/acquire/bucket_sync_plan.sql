WITH remote AS (
    SELECT string_split(object_key, '/')[-1] AS filename, object_key, modified_at, length
    FROM bucket_objects
    WHERE ends_with(object_key, '.nc')
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY modified_at DESC, object_key DESC) = 1
), landed AS (
    SELECT path[5:] AS filename, modified_at, length
    FROM scene_files
    WHERE regexp_full_match(path, 'raw/[^/]*\.nc')
), compared AS (
    SELECT filename, r.object_key, r.length,
        CASE WHEN l.length IS NULL THEN 'new' WHEN r.length IS NULL THEN 'local_only'
            WHEN r.length <> l.length OR r.modified_at > l.modified_at THEN 'changed'
            ELSE 'current' END AS action
    FROM remote r
    FULL JOIN landed l USING (filename)
)
SELECT filename, action, object_key, if(action IN ('new', 'changed'), length, 0) AS fetch_bytes
FROM compared
