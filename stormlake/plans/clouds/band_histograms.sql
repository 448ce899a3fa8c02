WITH bins AS (
    SELECT band, floor(value / if(band BETWEEN 1 AND 6, 0.0625, 1))::BIGINT AS bin, count(*) AS cell_count
    FROM cells
    JOIN scenes USING (scene_id)
    GROUP BY ALL
)
SELECT *, sum(cell_count) OVER (PARTITION BY band ORDER BY bin) / sum(cell_count) OVER (PARTITION BY band)
    AS cumulative_share
FROM bins
