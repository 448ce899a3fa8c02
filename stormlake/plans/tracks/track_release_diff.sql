WITH latest AS (
    SELECT *, coalesce(header.code, '') AS storm_code
    FROM all_lines
    WHERE is_clean AND filename IN (SELECT filename FROM track_updates)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY is_release, filename, storm_code, date, time)
)
SELECT filename, storm_code, date, time,
    CASE WHEN o.status IS NULL THEN 'added' WHEN n.status IS NULL THEN 'removed' ELSE 'revised' END
        AS change_type,
    o.status AS old_status, n.status AS new_status, o.max_wind_knots AS old_wind,
    n.max_wind_knots AS new_wind,
    coalesce(o.latitude <> n.latitude OR o.longitude <> n.longitude, false) AS moved
FROM (SELECT * FROM latest WHERE NOT is_release) o
FULL JOIN (SELECT * FROM latest WHERE is_release) n USING (filename, storm_code, date, time)
WHERE (o.status, o.latitude, o.longitude, o.max_wind_knots)
    IS DISTINCT FROM (n.status, n.latitude, n.longitude, n.max_wind_knots)
