WITH points AS (
    SELECT length_of_membership AS x, yearly_amount_spent AS y,
           regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept
    FROM member_spend WHERE isfinite(x) AND isfinite(y)
), fit AS (
    SELECT slope, intercept, count(*) AS n, min(x) AS lo, max(x) AS hi, avg(x) AS m, regr_sxx(y, x) AS sxx,
           sqrt(sum(pow(y - intercept - slope * x, 2)) / greatest(count(*) - 2, 1)) AS s,
           if(min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
    FROM points GROUP BY slope, intercept HAVING n > 2 AND lo < hi
), grid AS (
    SELECT *, lo + (hi - lo) * point_no / 99 AS x_value, 1.96 * s * sqrt(1 / n + pow(x_value - m, 2) / sxx) AS reach
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM fit)
)
SELECT point_no, x_value, intercept + slope * x_value AS fitted, fitted - reach AS band_low,
       fitted + reach AS band_high, slope, intercept, r_squared
FROM grid
