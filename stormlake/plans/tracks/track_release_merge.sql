SELECT filename, date, time, latitude, longitude, max_wind_knots, status, category
FROM all_lines
WHERE is_clean AND (is_release OR filename NOT IN (SELECT filename FROM track_updates))
