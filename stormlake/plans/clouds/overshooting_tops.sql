WITH pairs AS (
    SELECT storm_id, scanned_at, v.scene_id AS vapour_id, i.scene_id AS infrared_id
    FROM scenes v
    JOIN scenes i USING (storm_id, scanned_at)
    WHERE v.band = 8 AND i.band = 13 AND v.is_current AND i.is_current
), shared AS (
    SELECT storm_id, scanned_at, i.value AS infrared, v.value - i.value AS difference
    FROM pairs
    JOIN cells i ON i.scene_id = infrared_id
    JOIN cells v ON v.scene_id = vapour_id AND v.grid_row = i.grid_row AND v.grid_col = i.grid_col
)
SELECT storm_id, scanned_at, count(difference) AS shared_cells,
    count(*) FILTER (difference > 0 AND infrared < 215) AS overshoot_cells, max(difference) AS max_difference
FROM pairs
LEFT JOIN shared USING (storm_id, scanned_at)
GROUP BY storm_id, scanned_at
