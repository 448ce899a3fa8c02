SELECT date, time, latitude, longitude, max_wind_knots, status, category
FROM clean_lines
WHERE status = 'HU' AND max_wind_knots >= 96
