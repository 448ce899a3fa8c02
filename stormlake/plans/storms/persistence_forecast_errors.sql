WITH cases AS (
    SELECT basin, lead_hours, a.wind::DOUBLE - b.wind AS error
    FROM (SELECT *, unnest([12, 24, 48, 72]) AS lead_hours FROM fixes) a
    JOIN fixes b ON b.storm_id = a.storm_id AND b.observed_at = a.observed_at + to_hours(lead_hours)
    JOIN storms s ON s.storm_id = a.storm_id
    WHERE a.is_synoptic AND basin IS NOT NULL AND error IS NOT NULL
)
SELECT basin, lead_hours, count(*) AS case_count, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM cases
GROUP BY basin, lead_hours
