-- The storm-following scenes. Of several with one storm, band and time, the last id is current.
SELECT scene_id, storm_id, band, make_timestamp(epoch_us(scanned_at)) AS scanned_at,
    make_timestamp(epoch_us(received_at)) AS received_at,
    storm_id IS NOT NULL
        AND scene_id = max(scene_id) OVER (PARTITION BY storm_id, band, scanned_at) AS is_current
FROM sector_scenes
