WITH spans AS (
    SELECT max(season)::BIGINT - min(season) + 1 AS years FROM storms GROUP BY catalog_id
), hits AS (
    SELECT (floor(lat / 5) * 5)::INTEGER AS cell_lat, (floor(lon / 5) * 5)::INTEGER AS cell_lon,
        threshold_knots, count(DISTINCT (catalog_id, season)) AS hit_years
    FROM fixes
    JOIN storms USING (storm_id)
    JOIN (VALUES (34), (64), (96)) thresholds(threshold_knots) ON wind >= threshold_knots
    WHERE lat IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT sum(years) FROM spans)::BIGINT AS record_years,
    (SELECT sum(years) FROM spans) / hit_years AS return_years
FROM hits
