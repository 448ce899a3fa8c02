WITH matched AS (
    SELECT scene_id, hour(scanned_at + to_seconds(round(lon * 240)::INTEGER))::INTEGER AS solar_hour
    FROM scenes
    JOIN fixes USING (storm_id)
    WHERE band = 13 AND lon IS NOT NULL AND abs(epoch(scanned_at - observed_at)) <= 3 * 3600
    QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY abs(epoch(scanned_at - observed_at)), observed_at) = 1
), measured AS (
    SELECT solar_hour, count(*) FILTER (value < 220) AS cold_cells, min(value) AS coldest
    FROM matched
    JOIN cells USING (scene_id)
    GROUP BY scene_id, solar_hour
)
SELECT solar_hour, count(*) AS scene_count, avg(cold_cells) AS mean_cold_cells, avg(coldest) AS mean_coldest
FROM measured
GROUP BY solar_hour
