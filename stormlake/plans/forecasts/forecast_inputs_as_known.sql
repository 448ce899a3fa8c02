WITH issued AS (
    SELECT *, observed_at + INTERVAL 3 HOUR AS due FROM reports
    WHERE storm_id IS NOT NULL AND is_synoptic AND received_at <= observed_at + INTERVAL 3 HOUR
    QUALIFY report_id = max(report_id) OVER (PARTITION BY storm_id, observed_at)
), earlier AS (
    SELECT i.storm_id, i.observed_at, r.wind
    FROM issued i JOIN reports r ON r.storm_id = i.storm_id
        AND r.observed_at = i.observed_at - INTERVAL 12 HOUR AND r.received_at <= i.due
    QUALIFY r.report_id = max(r.report_id) OVER (PARTITION BY i.storm_id, i.observed_at)
), measured AS (
    SELECT scene_id, avg(value)::FLOAT AS mean_radiance, max(value)::FLOAT AS max_radiance
    FROM cells GROUP BY scene_id
), seen AS (
    SELECT i.storm_id, i.observed_at, m.*
    FROM issued i JOIN scenes s ON s.storm_id = i.storm_id AND s.band = 13 AND s.received_at <= i.due
        AND s.scanned_at BETWEEN i.observed_at - INTERVAL 6 HOUR AND i.due
    JOIN measured m ON m.scene_id = s.scene_id
    QUALIFY row_number() OVER (
        PARTITION BY i.storm_id, i.observed_at ORDER BY s.scanned_at DESC, s.scene_id DESC) = 1
)
SELECT i.storm_id, i.observed_at, i.report_id, i.lat, i.lon, i.wind AS wind_now,
    i.pressure AS min_pressure_mb, e.wind AS wind_12h_ago, s.scene_id, s.mean_radiance, s.max_radiance,
    f.wind AS actual_wind
FROM issued i
LEFT JOIN earlier e ON e.storm_id = i.storm_id AND e.observed_at = i.observed_at
LEFT JOIN seen s ON s.storm_id = i.storm_id AND s.observed_at = i.observed_at
LEFT JOIN fixes f ON f.storm_id = i.storm_id AND f.observed_at = i.observed_at + INTERVAL 24 HOUR
