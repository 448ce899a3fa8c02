SELECT status, category,
    count(*) FILTER (is_current) AS record_count,
    max(max_wind_knots) FILTER (is_current) AS max_wind,
    count(*) FILTER (NOT is_release) AS previous_count,
    max(max_wind_knots) FILTER (NOT is_release) AS previous_max_wind
FROM (SELECT *, is_release OR filename NOT IN (SELECT filename FROM track_updates) AS is_current FROM all_lines)
WHERE is_clean
GROUP BY status, category
