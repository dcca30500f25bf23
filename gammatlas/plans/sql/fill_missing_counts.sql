-- Readings with a position, their missing counts replaced.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT detector_id, lat, lon, epoch_s,
    coalesce(gamma_cps, (SELECT avg(gamma_cps) FROM kept WHERE gamma_cps > 0)) AS gamma,
    coalesce(neutron_cps, 0) AS neutron_cps,
    gamma_cps IS NULL OR neutron_cps IS NULL AS was_missing
FROM kept
