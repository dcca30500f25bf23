-- Campus readings more than three Poisson deviations above the mean count.
WITH kept AS (
    SELECT *,
        lat::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lat,
        lon::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lon
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT lat, lon, gamma_cps, rounded_lat, rounded_lon
FROM kept
WHERE gamma_cps > (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) FROM kept)
