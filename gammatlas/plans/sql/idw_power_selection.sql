-- The leave-one-out error of inverse distance weighting with four exponents.
WITH kept AS (
    SELECT *,
        lat::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lat,
        lon::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lon
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.10902e0 AND lat < 40.116430e0 AND lon > -88.23033e0 AND lon < -88.223750e0
        AND epoch_s > 1457676000 AND epoch_s < 1457762400
),
samples AS (
    SELECT rounded_lat AS lat, rounded_lon AS lon, avg(gamma_cps) AS value FROM kept GROUP BY 1, 2
),
neighbours AS (
    SELECT a.*, b.value AS other, unnest([1, 2, 3, 4]) AS exponent,
        sqrt((111195 * (a.lat - b.lat)) ** 2 + (85044 * (a.lon - b.lon)) ** 2) AS distance
    FROM samples AS a JOIN samples AS b ON b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003
    WHERE distance > 0 AND distance <= 30
),
errors AS (
    SELECT exponent, weighted_avg(other, 1 / distance ** exponent) - value AS error
    FROM neighbours
    GROUP BY exponent, lat, lon, value
),
scores AS (
    SELECT exponent, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
    FROM (SELECT unnest([1, 2, 3, 4]) AS exponent) LEFT JOIN errors USING (exponent)
    GROUP BY exponent
)
SELECT *, n_scored > 0 AND row_number() OVER (ORDER BY round(rmse, 10), exponent) = 1 AS is_best
FROM scores
