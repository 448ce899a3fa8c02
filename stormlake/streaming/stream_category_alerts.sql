SELECT storm_id, levels.category, report_id, received_at, observed_at, wind AS max_wind_knots
FROM reports
JOIN (VALUES ('Cat_1', 64), ('Cat_2', 83), ('Cat_3', 96), ('Cat_4', 113), ('Cat_5', 137))
    levels(category, knots) ON wind >= knots
WHERE storm_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY report_id = min(report_id) OVER (PARTITION BY storm_id, knots)
