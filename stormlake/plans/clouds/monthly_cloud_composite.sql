SELECT month(scanned_at)::INTEGER AS month, grid_row, grid_col, count(*) AS scene_count,
    avg(value) AS mean_radiance, min(value) AS min_radiance, count(*) FILTER (value < 220) AS cold_count
FROM cells
JOIN scenes USING (scene_id)
WHERE band = 13
GROUP BY ALL
