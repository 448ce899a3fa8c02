WITH placed AS (
    SELECT storm_id, catalog_id, observed_at, xyz FROM fixes JOIN storms USING (storm_id) WHERE lat IS NOT NULL
), meetings AS (
    SELECT a.storm_id AS storm_a, b.storm_id AS storm_b, observed_at,
        12742 * asin(least(1, list_distance(a.xyz, b.xyz) / 2)) AS km
    FROM placed a
    JOIN placed b USING (catalog_id, observed_at)
    WHERE a.storm_id < b.storm_id
)
SELECT storm_a, storm_b, count(*) AS meeting_count, min(observed_at) AS first_at,
    max(observed_at) AS last_at, min(km) AS min_km
FROM meetings
WHERE km <= 1000
GROUP BY storm_a, storm_b
