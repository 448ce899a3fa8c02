SELECT storm_id, observed_at,
    (row_number() OVER (PARTITION BY storm_id ORDER BY observed_at))::INTEGER AS landfall_no,
    lat, lon, wind AS max_wind_knots, category,
    (
        SELECT min(later.wind)
        FROM fixes later
        WHERE later.storm_id = f.storm_id AND later.observed_at > f.observed_at
            AND later.observed_at <= f.observed_at + INTERVAL 24 HOUR
    ) AS lowest_wind_24h
FROM fixes f
WHERE record_flag = 'L'
