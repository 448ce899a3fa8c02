SELECT report_id, scene_id, storm_id, band, observed_at, scanned_at,
    greatest(r.received_at, s.received_at) AS ready_at
FROM reports r
JOIN scenes s USING (storm_id)
WHERE abs(epoch(scanned_at - observed_at)) <= 3600
    AND r.received_at <= observed_at + INTERVAL 48 HOUR AND s.received_at <= scanned_at + INTERVAL 48 HOUR
