-- The nearest-rank quartiles and the cap of every ten-metre cell.
WITH kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0001e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0001e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT lat_key, lon_key, count(*) AS n_readings, quantile_disc(gamma_cps, 0.25) AS q1,
    quantile_disc(gamma_cps, 0.5) AS q2, quantile_disc(gamma_cps, 0.75) AS q3,
    q3 + 1.5e0 * (q3 - q1) AS cap
FROM kept
GROUP BY lat_key, lon_key
