WITH timed AS (
    SELECT coalesce(basin, 'UNKNOWN') AS basin, observed_at::DATE AS observed_on, wind,
        received_at > observed_at + INTERVAL 48 HOUR AS is_late
    FROM reports
    LEFT JOIN storms USING (storm_id)
    WHERE observed_at IS NOT NULL
)
SELECT basin, observed_on, count(*) FILTER (NOT is_late) AS report_count,
    count(*) FILTER (is_late) AS late_count, max(wind) FILTER (NOT is_late) AS max_wind
FROM timed
GROUP BY basin, observed_on
