WITH peaks AS (
    SELECT basin, season, storm_id, storm_name, max(wind) AS peak_wind, min(pressure) AS min_pressure_mb
    FROM fixes
    JOIN storms USING (storm_id)
    WHERE basin IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
    HAVING count(wind) > 0
)
SELECT basin, season,
    (row_number() OVER (PARTITION BY basin, season
        ORDER BY peak_wind DESC, min_pressure_mb NULLS LAST, storm_id))::INTEGER AS place,
    storm_id, storm_name, peak_wind, min_pressure_mb
FROM peaks
QUALIFY place <= 3
