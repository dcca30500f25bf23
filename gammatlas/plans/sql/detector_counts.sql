-- Clean campus readings per detector.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT detector_id, count(*) AS n_readings
FROM kept
GROUP BY detector_id
