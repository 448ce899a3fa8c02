-- The valid cells of all scenes.
SELECT scene_id, (16 * tile_row + i // 16)::INTEGER AS grid_row,
    (16 * tile_col + i % 16)::INTEGER AS grid_col, entry::DOUBLE AS value
FROM (SELECT *, unnest(cmi) AS entry, unnest(range(256)) AS i FROM whole_tiles)
WHERE isfinite(entry)
