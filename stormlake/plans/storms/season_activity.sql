SELECT catalog_id, basin, season, count(DISTINCT s.storm_id) AS storm_count,
    count(DISTINCT f.storm_id) AS tropical_storms,
    count(DISTINCT f.storm_id) FILTER (status = 'HU' AND wind >= 64) AS hurricanes,
    count(DISTINCT f.storm_id) FILTER (status = 'HU' AND wind >= 96) AS major_hurricanes,
    coalesce(sum(wind::DOUBLE * wind) FILTER (is_synoptic), 0) / 10000 AS ace
FROM storms s
LEFT JOIN fixes f ON f.storm_id = s.storm_id AND status IN ('TS', 'SS', 'HU') AND wind >= 34
WHERE basin IS NOT NULL AND season IS NOT NULL
GROUP BY catalog_id, basin, season
