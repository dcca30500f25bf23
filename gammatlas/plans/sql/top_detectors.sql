-- The ten detectors with most clean campus readings.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, detector_id))::INT AS place, detector_id,
    count(*) AS n_readings
FROM kept
GROUP BY detector_id
QUALIFY place <= 10
