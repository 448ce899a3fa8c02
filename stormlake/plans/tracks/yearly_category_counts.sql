SELECT date[:4]::INTEGER AS year,
    count(*) FILTER (max_wind_knots < 64) AS non_hurricane,
    count(*) FILTER (max_wind_knots BETWEEN 64 AND 82) AS cat_1,
    count(*) FILTER (max_wind_knots BETWEEN 83 AND 95) AS cat_2,
    count(*) FILTER (max_wind_knots BETWEEN 96 AND 112) AS cat_3,
    count(*) FILTER (max_wind_knots BETWEEN 113 AND 136) AS cat_4,
    count(*) FILTER (max_wind_knots >= 137) AS cat_5,
    max(max_wind_knots) AS max_wind
FROM clean_lines
GROUP BY ALL
