WITH delays AS (
    SELECT year(observed_at)::INTEGER AS year, count(*) > 1 AS corrected,
        floor(epoch(min(received_at) - observed_at) / 60)::BIGINT AS minutes
    FROM reports
    WHERE storm_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY storm_id, observed_at
)
SELECT year, count(*) AS fix_count, count(*) FILTER (corrected) AS corrected_count,
    list_sort(list(minutes))[(count(*) + 1) // 2] AS median_minutes,
    list_sort(list(minutes))[(count(*) * 19 + 19) // 20] AS p95_minutes,
    max(minutes) AS longest_minutes
FROM delays
GROUP BY year
