SELECT CASE WHEN status IS NULL AND category IS NULL THEN 'total' WHEN status IS NULL THEN 'category'
        WHEN category IS NULL THEN 'status' ELSE 'pair' END AS level,
    coalesce(status, 'ALL') AS status, coalesce(category, 'ALL') AS category,
    record_count, max_wind, mean_wind
FROM (
    SELECT status, category, count(*) AS record_count, max(max_wind_knots) AS max_wind,
        avg(max_wind_knots) AS mean_wind
    FROM clean_lines
    GROUP BY CUBE (status, category)
)
WHERE record_count > 0
