WITH inland AS (
    SELECT basin, later.storm_id, landfall.observed_at AS landed_at, landfall.wind AS landing_wind,
        later.wind, epoch(later.observed_at - landfall.observed_at) / 3600 AS hours
    FROM fixes AS later
    JOIN storms USING (storm_id)
    JOIN fixes AS landfall USING (storm_id)
    WHERE landfall.record_flag = 'L' AND landfall.wind IS NOT NULL AND hours > 0 AND hours <= 24
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY later.storm_id, later.observed_at)
)
SELECT basin, count(DISTINCT (storm_id, landed_at)) AS landfall_count, count(*) AS fix_count,
    sum(hours * ln((landing_wind - 26.7::DOUBLE) / (wind - 26.7::DOUBLE))) / sum(hours * hours) AS decay_per_hour
FROM inland
WHERE basin IS NOT NULL AND wind > 26.7 AND landing_wind > 26.7
GROUP BY basin
