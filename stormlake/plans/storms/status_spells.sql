WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY storm_id ORDER BY observed_at)
        - row_number() OVER (PARTITION BY storm_id, status ORDER BY observed_at) AS island
    FROM fixes
    WHERE status <> ''
), spells AS (
    SELECT storm_id, status, min(observed_at) AS first_at, max(observed_at) AS last_at,
        count(*) AS fix_count, max(wind) AS peak_wind
    FROM islands
    GROUP BY storm_id, status, island
)
SELECT storm_id, (row_number() OVER life)::INTEGER AS spell_no, status, first_at, last_at, fix_count,
    peak_wind, lead(status) OVER life AS next_status
FROM spells
WINDOW life AS (PARTITION BY storm_id ORDER BY first_at)
