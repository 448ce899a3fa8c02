SELECT filename, line_no, header.code AS storm_code, header.name AS storm_name, observed_at,
    fields[3] AS record_flag, status, lat, lon, max_wind_knots,
    CASE WHEN pressure > -99 THEN pressure END AS min_pressure_mb
FROM clean_lines
