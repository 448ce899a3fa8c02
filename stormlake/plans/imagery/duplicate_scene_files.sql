SELECT path[5:] AS filename,
    first(path[5:]) OVER (PARTITION BY content ORDER BY modified_at, path) AS original,
    length
FROM scene_files
WHERE regexp_full_match(path, 'raw/[^/]*\.nc')
QUALIFY filename <> original
