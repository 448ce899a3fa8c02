WITH matched AS (
    SELECT scene_id, storm_id, category
    FROM scenes
    JOIN fixes USING (storm_id)
    WHERE band = 13 AND wind IS NOT NULL AND abs(epoch(scanned_at - observed_at)) <= 10800
    QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY abs(epoch(scanned_at - observed_at)), observed_at) = 1
)
SELECT category, count(DISTINCT scene_id) AS scene_count, count(DISTINCT storm_id) AS storm_count,
    count(*) AS cell_count, avg(value) AS mean_radiance, avg((value < 220)::INTEGER) AS cold_share
FROM matched
JOIN cells USING (scene_id)
GROUP BY category
