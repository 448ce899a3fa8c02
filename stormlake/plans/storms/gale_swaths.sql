WITH gales AS (
    SELECT *, greatest(gale_radii.ne, gale_radii.se, gale_radii.sw, gale_radii.nw) / 60 AS degrees
    FROM fixes
    WHERE lat IS NOT NULL
), parallels AS (
    SELECT *, unnest(generate_series(greatest(floor(lat - degrees), -89)::INTEGER,
        least(ceil(lat + degrees), 89)::INTEGER))::INTEGER AS point_lat
    FROM gales
    WHERE degrees > 0
), points AS (
    SELECT storm_id, observed_at, gale_radii, xyz, point_lat, point_lon::INTEGER AS point_lon,
        point_lat >= lat AS is_north,
        (point_lon * 10 - round(lon * 10)::INTEGER + 3600) % 3600 < 1800 AS is_east
    FROM (SELECT *, unnest(range(-180, 180)) AS point_lon FROM parallels)
), measured AS (
    SELECT *,
        CASE WHEN is_north AND is_east THEN gale_radii.ne WHEN is_north THEN gale_radii.nw
            WHEN is_east THEN gale_radii.se ELSE gale_radii.sw END AS radius,
        12742 * asin(least(1, sqrt(pow(xyz[1] - cos(radians(point_lat)) * cos(radians(point_lon)), 2)
            + pow(xyz[2] - cos(radians(point_lat)) * sin(radians(point_lon)), 2)
            + pow(xyz[3] - sin(radians(point_lat)), 2)) / 2)) AS km
    FROM points
)
SELECT storm_id, point_lat, point_lon, count(*) AS fix_count, min(observed_at) AS first_at,
    max(observed_at) AS last_at
FROM measured
WHERE radius > 0 AND km <= radius::DOUBLE * 1.852
GROUP BY storm_id, point_lat, point_lon
