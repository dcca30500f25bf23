-- Each day's pairs of samples less than 30 m apart.
WITH kept AS (
    SELECT *,
        DATE '1970-01-01' + (epoch_s // 86400)::INT AS utc_day,
        lat::VARCHAR::DECIMAL(12, 4)::DOUBLE AS rounded_lat,
        lon::VARCHAR::DECIMAL(12, 4)::DOUBLE AS rounded_lon
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
samples AS (
    SELECT utc_day, rounded_lat AS lat, rounded_lon AS lon, avg(gamma_cps) AS value
    FROM kept
    GROUP BY 1, 2, 3
)
SELECT utc_day, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
    sqrt((111195 * (a.lat - b.lat)) ** 2 + (85044 * (a.lon - b.lon)) ** 2) AS distance_m,
    (a.value - b.value) ** 2 / 2 AS half_sq_diff
FROM samples AS a JOIN samples AS b USING (utc_day)
WHERE (a.lat < b.lat OR (a.lat = b.lat AND a.lon < b.lon)) AND distance_m < 30
