SELECT filename, line_no, value,
    CASE WHEN is_header THEN 'header' WHEN NOT is_observation THEN 'not_observation'
        WHEN len(fields) < 7 THEN 'short_line' WHEN max_wind_knots IS NULL THEN 'bad_wind'
        WHEN max_wind_knots <= -99 THEN 'missing_wind' ELSE 'blank_status' END AS reason
FROM current_lines
WHERE NOT is_clean
