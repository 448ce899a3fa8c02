-- Each tile that lies on the grid and has all its entries, once.
SELECT DISTINCT ON (scene_id, tile_row, tile_col) *
FROM scene_tiles
WHERE tile_row BETWEEN 0 AND 44 AND tile_col BETWEEN 0 AND 89 AND len(cmi) = 256
