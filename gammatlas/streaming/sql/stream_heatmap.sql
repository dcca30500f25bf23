-- The hourly heat map of the campus.
WITH kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0005e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0005e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
)
SELECT epoch_s // 3600 * 3600 AS hour_s, lat_key, lon_key, count(*) AS n_readings,
    max(gamma_cps) AS max_gamma, avg(gamma_cps) FILTER (gamma_cps < 91) AS avg_background
FROM kept
GROUP BY ALL
