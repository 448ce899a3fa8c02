SELECT storm_id, observed_at, report_id, status, lat, lon, wind AS max_wind_knots,
    count(*) OVER storm AS fix_count, max(wind) OVER storm AS peak_wind
FROM fixes
WINDOW storm AS (PARTITION BY storm_id)
QUALIFY observed_at = max(observed_at) OVER storm
