-- One day's semivariogram in four directions.
WITH kept AS (
    SELECT *,
        lat::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lat,
        lon::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lon
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.10902e0 AND lat < 40.116430e0 AND lon > -88.23033e0 AND lon < -88.223750e0
        AND epoch_s > 1457676000 AND epoch_s < 1457762400
),
points AS (
    SELECT row_number() OVER (ORDER BY rounded_lat, rounded_lon, gamma_cps) AS id,
        rounded_lat AS lat, rounded_lon AS lon, gamma_cps
    FROM kept
),
pairs AS (
    SELECT 111195 * (b.lat - a.lat) AS north, 85044 * (b.lon - a.lon) AS east,
        sqrt(north ** 2 + east ** 2) AS distance, (a.gamma_cps - b.gamma_cps) ** 2 / 2 AS half_sq
    FROM points AS a JOIN points AS b ON a.id < b.id AND b.lat < a.lat + 0.0003
    WHERE distance < 30
)
SELECT (round(degrees(atan2(east, north)) / 45)::INT + 4) % 4 * 45 AS azimuth,
    floor(distance)::INT AS lag_bin, count(*) AS n_pairs, avg(distance) AS lag_m,
    avg(half_sq) AS semivariance
FROM pairs
WHERE distance > 0
GROUP BY ALL
