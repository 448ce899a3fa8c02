WITH usable AS (
    SELECT * FROM scenes WHERE band = 13 AND scene_id IN (SELECT scene_id FROM cells)
), flagged AS (
    SELECT storm_id, observed_at, EXISTS (
        SELECT 1 FROM usable u WHERE u.storm_id = f.storm_id AND abs(epoch(scanned_at - observed_at)) <= 10800
    ) AS covered
    FROM fixes f
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY storm_id ORDER BY observed_at)
        - row_number() OVER (PARTITION BY storm_id, covered ORDER BY observed_at) AS island
    FROM flagged
), runs AS (
    SELECT storm_id, covered, count(*) AS length FROM islands GROUP BY storm_id, covered, island
)
SELECT storm_id, sum(length)::BIGINT AS fix_count, sum(if(covered, length, 0))::BIGINT AS covered_fixes,
    (SELECT count(*) FROM usable u WHERE u.storm_id = r.storm_id) AS scene_count,
    max(if(covered, 0, length)) AS longest_uncovered
FROM runs r
GROUP BY storm_id
