-- The bucket objects whose base name is a scan name.
WITH parts AS (
    SELECT object_key, modified_at, unnest(regexp_extract(
        object_key, '(?:^|/)IMG_R([0-9]{7})_C([0-9]{2})_s([0-9]{13})_c([0-9]{13})\.nc$',
        ['sector', 'band', 'started', 'created']))
    FROM bucket_objects
), timed AS (
    SELECT *, try_strptime(started, '%Y%j%H%M%S') AS scan_start,
        try_strptime(created, '%Y%j%H%M%S') AS created_at
    FROM parts
)
SELECT object_key, modified_at, try_cast(sector AS INTEGER) AS sector,
    try_cast(band AS INTEGER) AS band, scan_start, created_at
FROM timed
WHERE strftime(scan_start, '%Y%j%H%M%S') = started AND strftime(created_at, '%Y%j%H%M%S') = created
    AND started >= '0001' AND created >= '0001'
