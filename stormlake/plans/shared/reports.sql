-- Each report once, typed. Unknown values are null, and xyz is the position on the unit sphere.
WITH typed AS (
    SELECT DISTINCT report_id, storm_id, make_timestamp(epoch_us(received_at)) AS received_at,
        record_flag, status, gale_radii,
        CASE WHEN regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(time, '[0-9]{4}')
            AND date >= '0001' AND time < '2400'
            THEN try_strptime(date || time, '%Y%m%d%H%M') END AS observed_at,
        CASE WHEN regexp_full_match(latitude, '[0-9]{1,3}\.[0-9][NS]')
            THEN latitude[:-2]::DOUBLE * if(latitude[-1] = 'S', -1, 1) + 0 END AS any_lat,
        CASE WHEN regexp_full_match(longitude, '[0-9]{1,3}\.[0-9][EW]')
            THEN longitude[:-2]::DOUBLE * if(longitude[-1] = 'W', -1, 1) + 0 END AS any_lon,
        CASE WHEN max_wind_knots > -99 THEN max_wind_knots END AS wind,
        CASE WHEN min_pressure_mb > -99 THEN min_pressure_mb END AS pressure
    FROM storm_reports
), placed AS (
    SELECT *,
        CASE WHEN abs(any_lat) <= 90 AND abs(any_lon) <= 180 THEN any_lat END AS lat,
        CASE WHEN abs(any_lat) <= 90 AND abs(any_lon) <= 180 THEN if(any_lon = 180, -180, any_lon) END AS lon
    FROM typed
)
SELECT *,
    strftime(observed_at, '%H%M') IN ('0000', '0600', '1200', '1800') AS is_synoptic,
    CASE WHEN wind >= 137 THEN 'Cat_5' WHEN wind >= 113 THEN 'Cat_4' WHEN wind >= 96 THEN 'Cat_3'
        WHEN wind >= 83 THEN 'Cat_2' WHEN wind >= 64 THEN 'Cat_1' WHEN wind < 64 THEN 'Non_Hurricane'
    END AS category,
    CASE WHEN lat IS NOT NULL THEN [cos(radians(lat)) * cos(radians(lon)),
        cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] END AS xyz
FROM placed
