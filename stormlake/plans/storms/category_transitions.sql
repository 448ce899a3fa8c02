SELECT basin, a.category AS from_category, b.category AS to_category, count(*) AS step_count,
    count(*) / sum(count(*)) OVER (PARTITION BY basin, a.category) AS share
FROM fixes a
JOIN fixes b ON b.storm_id = a.storm_id AND b.observed_at = a.observed_at + INTERVAL 6 HOUR
JOIN storms s ON s.storm_id = a.storm_id
WHERE a.is_synoptic AND a.wind IS NOT NULL AND b.wind IS NOT NULL AND basin IS NOT NULL
GROUP BY basin, a.category, b.category
