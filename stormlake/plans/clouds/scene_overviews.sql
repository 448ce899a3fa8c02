SELECT scene_id, grid_row // 4 AS block_row, grid_col // 4 AS block_col, count(*)::INTEGER AS cell_count,
    avg(value)::FLOAT AS mean_radiance, max(value)::FLOAT AS max_radiance
FROM cells
GROUP BY ALL
