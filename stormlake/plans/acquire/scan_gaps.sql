WITH slots AS (
    SELECT DISTINCT sector, band, time_bucket(INTERVAL 10 MINUTE, scan_start) AS slot FROM scans
), steps AS (
    SELECT *, lead(slot) OVER (PARTITION BY sector, band ORDER BY slot) AS next_slot FROM slots
)
SELECT sector, band, slot + INTERVAL 10 MINUTE AS first_missing,
    next_slot - INTERVAL 10 MINUTE AS last_missing,
    date_diff('minute', slot, next_slot) // 10 - 1 AS missing_scans
FROM steps
WHERE next_slot > slot + INTERVAL 10 MINUTE
