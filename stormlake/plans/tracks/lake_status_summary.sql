SELECT status, count(*) AS record_count, max(max_wind_knots) AS max_wind
FROM clean_lines
GROUP BY status
