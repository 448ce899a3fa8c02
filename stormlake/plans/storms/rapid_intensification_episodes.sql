WITH windows AS (
    SELECT a.storm_id, a.observed_at AS start_at, b.observed_at AS end_at, a.wind AS start_wind,
        b.wind AS end_wind, b.wind::BIGINT - a.wind AS gain
    FROM fixes a
    JOIN fixes b ON b.storm_id = a.storm_id AND b.observed_at = a.observed_at + INTERVAL 24 HOUR
    WHERE gain >= 30
), marked AS (
    SELECT *, start_at > lag(end_at) OVER (PARTITION BY storm_id ORDER BY start_at) AS opens FROM windows
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY storm_id ORDER BY start_at) AS episode FROM marked
)
SELECT storm_id, min(start_at) AS start_at, max(end_at) AS end_at,
    arg_min(start_wind, start_at) AS start_wind, arg_max(end_wind, end_at) AS end_wind,
    count(*) AS window_count, try_cast(max(gain) AS INTEGER) AS max_gain
FROM numbered
GROUP BY storm_id, episode
