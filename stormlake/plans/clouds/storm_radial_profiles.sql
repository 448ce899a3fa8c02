WITH centres AS (
    SELECT scene_id, storm_id, observed_at, xyz
    FROM scenes
    JOIN fixes USING (storm_id)
    WHERE band = 13 AND lat IS NOT NULL AND abs(epoch(scanned_at - observed_at)) <= 10800
    QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY abs(epoch(scanned_at - observed_at)), observed_at) = 1
), ringed AS (
    SELECT *, radians(90 - (grid_row + 0.5) / 4) AS phi, radians((grid_col + 0.5) / 4 - 180) AS theta,
        floor(12742 * asin(least(1, list_distance(xyz,
            [cos(phi) * cos(theta), cos(phi) * sin(theta), sin(phi)]) / 2)) / 50)::INTEGER AS ring
    FROM centres
    JOIN cells USING (scene_id)
)
SELECT scene_id, ring, storm_id, observed_at, count(*) AS cell_count, avg(value) AS mean_radiance,
    min(value) AS min_radiance
FROM ringed
WHERE ring <= 5
GROUP BY scene_id, ring, storm_id, observed_at
