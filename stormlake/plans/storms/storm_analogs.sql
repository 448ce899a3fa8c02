WITH starts AS (
    SELECT storm_id, min(observed_at) AS start_at FROM fixes WHERE is_synoptic AND lat IS NOT NULL GROUP BY ALL
), eligible AS (
    SELECT storm_id, catalog_id, basin, season, list(xyz ORDER BY observed_at) AS opening,
        max(season) OVER (PARTITION BY catalog_id, basin) AS latest
    FROM starts
    JOIN fixes USING (storm_id)
    JOIN storms USING (storm_id)
    WHERE date_diff('minute', start_at, observed_at) IN (0, 1440, 2880) AND lat IS NOT NULL
        AND basin IS NOT NULL AND season IS NOT NULL
    GROUP BY storm_id, catalog_id, basin, season
    HAVING count(*) = 3
), pairs AS (
    SELECT t.storm_id, c.storm_id AS analog_id, list_avg(list_transform([1, 2, 3],
        lambda day: 12742 * asin(least(1, list_distance(t.opening[day], c.opening[day]) / 2)))) AS mean_km
    FROM eligible t
    JOIN eligible c USING (catalog_id, basin)
    WHERE t.season = t.latest AND c.season < c.latest
)
SELECT storm_id,
    (row_number() OVER (PARTITION BY storm_id ORDER BY round(mean_km, 6), analog_id))::INTEGER AS place,
    analog_id, mean_km
FROM pairs
QUALIFY place <= 5
