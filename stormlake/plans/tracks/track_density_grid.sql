SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, count(*) AS record_count,
    count(*) FILTER (max_wind_knots >= 64) AS hurricane_count, max(max_wind_knots) AS max_wind,
    avg(max_wind_knots) AS mean_wind
FROM clean_lines
WHERE lat IS NOT NULL
GROUP BY ALL
