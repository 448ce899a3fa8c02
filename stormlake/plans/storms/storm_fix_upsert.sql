SELECT storm_id, observed_at, report_id, status, lat, lon, wind AS max_wind_knots,
    pressure AS min_pressure_mb, category
FROM fixes
