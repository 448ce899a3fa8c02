SELECT storm_id, observed_at, 'wind_range' AS rule_name, report_id FROM fixes WHERE wind < 0 OR wind > 200
UNION ALL
SELECT storm_id, observed_at, 'pressure_range', report_id FROM fixes WHERE pressure < 850 OR pressure > 1050
UNION ALL
(
    SELECT storm_id, observed_at, 'wind_jump', report_id
    FROM fixes
    WHERE wind IS NOT NULL
    WINDOW track AS (PARTITION BY storm_id ORDER BY observed_at)
    QUALIFY abs(wind::BIGINT - lag(wind) OVER track) > 50
        AND observed_at <= lag(observed_at) OVER track + INTERVAL 6 HOUR
)
UNION ALL
SELECT storm_id, observed_at, 'position_jump', report_id FROM legs WHERE km / hours > 150
