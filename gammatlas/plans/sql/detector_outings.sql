-- Runs of a detector's readings with no pause above five minutes.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
steps AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER track > 300, true) AS opens,
        111195 * (lat - lag(lat) OVER track) AS north, 85044 * (lon - lag(lon) OVER track) AS east
    FROM kept
    WINDOW track AS (PARTITION BY detector_id ORDER BY epoch_s, lat, lon)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY detector_id ORDER BY epoch_s) AS outing FROM steps
)
SELECT detector_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_readings,
    avg(gamma_cps) AS avg_gamma, max(gamma_cps) AS max_gamma,
    sum(CASE WHEN opens THEN 0 ELSE sqrt(north ** 2 + east ** 2) END) AS path_m
FROM numbered
GROUP BY detector_id, outing
