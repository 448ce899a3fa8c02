WITH complete AS (
    SELECT storm_id, observed_at, lat, lon, wind::DOUBLE AS wind, lead(observed_at) OVER track AS next_at,
        lead(lat) OVER track AS next_lat, lead(lon) OVER track AS next_lon, lead(wind) OVER track AS next_wind
    FROM fixes
    WHERE lat IS NOT NULL AND wind IS NOT NULL
    WINDOW track AS (PARTITION BY storm_id ORDER BY observed_at)
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', observed_at), next_at, INTERVAL 1 HOUR)) AS hour_at
    FROM complete
    WHERE next_at <= observed_at + INTERVAL 12 HOUR
), between_fixes AS (
    SELECT *, date_diff('minute', observed_at, hour_at) / date_diff('minute', observed_at, next_at) AS part,
        round(lon + part * ((round((next_lon - lon) * 10)::INTEGER + 5400) % 3600 - 1800) / 10, 6) AS moved
    FROM hours
    WHERE hour_at > observed_at AND hour_at < next_at
)
SELECT storm_id, observed_at AS hour_at, lat, lon, wind AS wind_knots, false AS interpolated
FROM complete
WHERE minute(observed_at) = 0
UNION ALL
SELECT storm_id, hour_at, round(lat + part * (next_lat - lat), 6) + 0,
    round(CASE WHEN moved >= 180 THEN moved - 360 WHEN moved < -180 THEN moved + 360 ELSE moved END, 6) + 0,
    round(wind + part * (next_wind - wind), 6), true
FROM between_fixes
