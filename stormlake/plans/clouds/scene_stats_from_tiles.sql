SELECT scene_id, coalesce(tile_count, 0) AS tile_count, coalesce(cell_count, 0) AS cell_count,
    coalesce(mean, 'NaN')::FLOAT AS mean_radiance, coalesce(peak, 'NaN')::FLOAT AS max_radiance
FROM (SELECT DISTINCT scene_id FROM scene_tiles)
LEFT JOIN (SELECT scene_id, count(*) AS tile_count FROM whole_tiles GROUP BY ALL) USING (scene_id)
LEFT JOIN (
    SELECT scene_id, count(*) AS cell_count, avg(value) AS mean, max(value) AS peak FROM cells GROUP BY ALL
) USING (scene_id)
