WITH points AS (
    SELECT basin, wind, pressure
    FROM fixes
    JOIN storms USING (storm_id)
    WHERE basin IS NOT NULL AND status IN ('HU', 'TS', 'TD') AND wind > 0 AND pressure BETWEEN 850 AND 1009
), laws AS (
    SELECT basin, count(*) AS fix_count,
        exp(regr_intercept(ln(wind), ln(1010 - pressure))) AS coefficient,
        regr_slope(ln(wind), ln(1010 - pressure)) AS exponent
    FROM points
    GROUP BY basin
    HAVING count(*) >= 10 AND count(DISTINCT pressure) > 1 AND count(DISTINCT wind) > 1
)
SELECT basin, fix_count, coefficient, exponent,
    sqrt(avg(pow(wind - coefficient * pow(1010 - pressure, exponent), 2))) AS rmse_knots
FROM laws
JOIN points USING (basin)
GROUP BY basin, fix_count, coefficient, exponent
