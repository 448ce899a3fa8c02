WITH turned AS (
    SELECT *, (round((lon - from_lon) * 10)::INTEGER + 3600) % 3600 AS tenths_east FROM legs
)
SELECT storm_id, observed_at, hours, km AS distance_km, km / hours AS speed_kmh,
    CASE WHEN 90 IN (abs(lat), abs(from_lat)) THEN NULL
        WHEN tenths_east = 0 THEN CASE WHEN lat > from_lat THEN 0 WHEN lat < from_lat THEN 180 END
        WHEN tenths_east = 1800 THEN CASE WHEN lat > -from_lat THEN 0 WHEN lat < -from_lat THEN 180 END
        ELSE (360 + degrees(atan2(sin(radians(lon - from_lon)),
            cos(radians(from_lat)) * tan(radians(lat))
                - sin(radians(from_lat)) * cos(radians(lon - from_lon))))) % 360
    END AS heading_deg,
    sum(km) OVER (PARTITION BY storm_id ORDER BY observed_at) AS track_km
FROM turned
