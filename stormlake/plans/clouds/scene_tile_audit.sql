WITH delivered AS (
    SELECT scene_id, count(*) AS deliveries, count(DISTINCT (tile_row, tile_col)) AS places
    FROM scene_tiles
    GROUP BY scene_id
), whole AS (
    SELECT scene_id, count(*) AS tiles FROM whole_tiles GROUP BY scene_id
), valid AS (
    SELECT scene_id, count(*) AS valid_cells FROM cells GROUP BY scene_id
)
SELECT scene_id, band IS NOT NULL AS listed, coalesce(tiles, 0) AS whole_count,
    coalesce(places, 0) - whole_count AS broken_count, coalesce(deliveries - places, 0) AS repeat_count,
    256 * whole_count - coalesce(valid_cells, 0) AS missing_cells
FROM sector_scenes
FULL JOIN delivered USING (scene_id)
LEFT JOIN whole USING (scene_id)
LEFT JOIN valid USING (scene_id)
