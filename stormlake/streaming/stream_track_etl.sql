SELECT filename, line_no, date, time, latitude, longitude, max_wind_knots, status, category
FROM clean_lines
