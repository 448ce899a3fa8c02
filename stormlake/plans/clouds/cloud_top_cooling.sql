WITH pairs AS (
    SELECT scene_id, lag(scene_id) OVER scans AS previous_id
    FROM scenes
    WHERE band = 13 AND is_current
    WINDOW scans AS (PARTITION BY storm_id ORDER BY scanned_at)
    QUALIFY scanned_at <= lag(scanned_at) OVER scans + INTERVAL 60 MINUTE
), shared AS (
    SELECT p.scene_id, later.value - earlier.value AS change
    FROM pairs p
    JOIN cells later ON later.scene_id = p.scene_id
    JOIN cells earlier ON earlier.scene_id = p.previous_id AND earlier.grid_row = later.grid_row
        AND earlier.grid_col = later.grid_col
)
SELECT scene_id, previous_id, count(change) AS shared_cells, count(*) FILTER (change <= -4) AS cooled_cells,
    avg(change) AS mean_change, min(change) AS min_change
FROM pairs
LEFT JOIN shared USING (scene_id)
GROUP BY scene_id, previous_id
