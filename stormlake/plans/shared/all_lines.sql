-- Every line of the current track files and of their next release, with its fields and its header.
WITH raw AS (
    SELECT false AS is_release, * FROM track_lines
    UNION ALL
    SELECT true, * FROM track_updates
), split AS (
    SELECT *, list_transform(string_split(value, ','), lambda f: trim(f, ' ')) AS fields,
        regexp_matches(value, '^[0-9]{8}') AS is_observation,
        regexp_matches(value, '^[A-Z]{2}[0-9]{6,},') AS is_header
    FROM raw
), numbered AS (
    SELECT *, list_transform([fields[3], fields[7], fields[8]], lambda f:
        CASE WHEN regexp_full_match(f, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
        THEN try_cast(regexp_extract(f, '[+-]') || '0' || regexp_extract(f, '^[^0-9.]*([0-9]*)', 1) AS INTEGER)
        END) AS numbers
    FROM split
), typed AS (
    SELECT *, fields[1] AS date, fields[2] AS time, fields[4] AS status, fields[5] AS latitude,
        fields[6] AS longitude, numbers[1] AS declared, numbers[2] AS max_wind_knots,
        numbers[3] AS pressure,
        CASE WHEN regexp_full_match(fields[5], '[0-9]{1,3}\.[0-9][NS]')
            THEN fields[5][:-2]::DOUBLE * if(fields[5][-1] = 'S', -1, 1) + 0 END AS any_lat,
        CASE WHEN regexp_full_match(fields[6], '[0-9]{1,3}\.[0-9][EW]')
            THEN fields[6][:-2]::DOUBLE * if(fields[6][-1] = 'W', -1, 1) + 0 END AS any_lon
    FROM numbered
)
SELECT *,
    coalesce(is_observation AND status <> '' AND max_wind_knots > -99, false) AS is_clean,
    CASE WHEN max_wind_knots >= 137 THEN 'Cat_5' WHEN max_wind_knots >= 113 THEN 'Cat_4'
        WHEN max_wind_knots >= 96 THEN 'Cat_3' WHEN max_wind_knots >= 83 THEN 'Cat_2'
        WHEN max_wind_knots >= 64 THEN 'Cat_1' ELSE 'Non_Hurricane' END AS category,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') AND regexp_full_match(time, '[0-9]{4}')
        AND date >= '0001' AND time < '2400'
        THEN try_strptime(date || time, '%Y%m%d%H%M') END AS observed_at,
    CASE WHEN abs(any_lat) <= 90 AND abs(any_lon) <= 180 THEN any_lat END AS lat,
    CASE WHEN abs(any_lat) <= 90 AND abs(any_lon) <= 180 THEN if(any_lon = 180, -180, any_lon) END AS lon,
    max(if(is_header, {'line_no': line_no, 'code': fields[1], 'name': fields[2]}, NULL))
        OVER (PARTITION BY is_release, filename ORDER BY line_no) AS header
FROM typed
