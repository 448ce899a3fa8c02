WITH counted AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (max_wind_knots < 0) AS negative_wind,
        count(*) FILTER (status NOT IN ('HU', 'TS', 'TD', 'EX', 'SD', 'SS', 'LO', 'WV', 'DB'))
            AS undocumented_status,
        count(*) FILTER (observed_at IS NULL) AS invalid_time,
        count(*) FILTER (lat IS NULL) AS unknown_position,
        count(*) FILTER (status = 'HU' AND max_wind_knots < 64
            OR status IN ('TS', 'TD') AND max_wind_knots >= 64) AS status_wind_conflict,
        count(*) - count(DISTINCT (date, time, latitude, longitude, max_wind_knots, status))
            AS repeated_row
    FROM clean_lines
)
SELECT check_name, failing_rows, total_rows
FROM counted
UNPIVOT (failing_rows FOR check_name IN (negative_wind, undocumented_status, invalid_time,
    unknown_position, status_wind_conflict, repeated_row))
