-- The newest report per storm and valid time.
SELECT * FROM reports
WHERE storm_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY report_id = max(report_id) OVER (PARTITION BY storm_id, observed_at)
