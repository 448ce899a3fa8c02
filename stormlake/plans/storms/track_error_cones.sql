WITH forecasts AS (
    SELECT basin, lead_hours, ahead.xyz AS actual,
        radians(least(greatest(now.lat + (now.lat - back.lat) * lead_hours / 12, -90), 90)) AS lat,
        radians(now.lon + (now.lon - back.lon) * lead_hours / 12) AS lon
    FROM fixes AS now
    JOIN storms USING (storm_id)
    JOIN fixes AS back USING (storm_id)
    JOIN fixes AS ahead USING (storm_id)
    JOIN (VALUES (12), (24), (48), (72)) AS leads (lead_hours)
        ON ahead.observed_at = now.observed_at + to_hours(lead_hours)
    WHERE now.is_synoptic AND back.observed_at = now.observed_at - INTERVAL 12 HOUR
        AND basin IS NOT NULL AND now.lat + back.lat + ahead.lat IS NOT NULL
), errors AS (
    SELECT *, list_distance(actual, [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]) AS chord,
        round(2 * 6371 * asin(least(chord / 2, 1)))::INTEGER AS km
    FROM forecasts
)
SELECT basin, lead_hours, count(*) AS case_count,
    list_sort(list(km))[(count(*) + 1) // 2] AS median_km,
    list_sort(list(km))[(count(*) * 2 + 2) // 3] AS cone_km
FROM errors
GROUP BY basin, lead_hours
