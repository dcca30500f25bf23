-- The fleet's heat map at nine nested cell sizes.
WITH kept AS (
    SELECT *,
        unnest(range(-4, 5))::INT AS zoom
    FROM readings
    WHERE gamma_cps > 0
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT zoom,
    floor((lat - 40.109028e0) / (0.0005e0 / 2 ** zoom))::INT AS lat_key,
    floor((lon + 88.230338e0) / (0.0005e0 / 2 ** zoom))::INT AS lon_key,
    count(*) AS n_readings, max(gamma_cps) AS max_gamma,
    avg(gamma_cps) FILTER (gamma_cps < 91) AS avg_background
FROM kept
GROUP BY ALL
