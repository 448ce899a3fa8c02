SELECT storm_id, storm_name, basin, season, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS fix_count, max(wind) AS peak_wind,
    first(observed_at ORDER BY wind DESC, observed_at) FILTER (wind IS NOT NULL) AS peak_at,
    arg_max(category, wind) AS peak_category, min(pressure) AS min_pressure_mb
FROM fixes
LEFT JOIN storms USING (storm_id)
GROUP BY storm_id, storm_name, basin, season
