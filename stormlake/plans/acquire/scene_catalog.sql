SELECT object_key, sector, band, scan_start, created_at,
    count(*) OVER (PARTITION BY sector, band, scan_start) AS versions,
    row_number() OVER (PARTITION BY sector, band, scan_start
        ORDER BY created_at DESC, modified_at DESC, object_key DESC) = 1 AS is_latest
FROM scans
