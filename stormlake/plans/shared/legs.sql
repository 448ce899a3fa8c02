-- Each fix with a known position, and the leg that leads to it from the one before.
WITH paired AS (
    SELECT *, lag(observed_at) OVER track AS from_at, lag(lat) OVER track AS from_lat,
        lag(lon) OVER track AS from_lon, lag(xyz) OVER track AS from_xyz
    FROM fixes
    WHERE lat IS NOT NULL
    WINDOW track AS (PARTITION BY storm_id ORDER BY observed_at)
)
SELECT *, date_diff('minute', from_at, observed_at) / 60 AS hours,
    12742 * asin(least(1, list_distance(from_xyz, xyz) / 2)) AS km
FROM paired
WHERE from_at IS NOT NULL
