-- The mean background of all detectors per campus cell.
WITH kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0005e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0005e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
)
SELECT lat_key, lon_key, avg(gamma_cps) AS avg_gamma
FROM kept
GROUP BY ALL
