-- The busiest detector's readings, numbered in order of time.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
busiest AS (
    SELECT detector_id
    FROM kept
    WHERE detector_id IS NOT NULL
    GROUP BY detector_id
    ORDER BY count(*) DESC, detector_id
    LIMIT 1
)
SELECT row_number() OVER (ORDER BY epoch_s NULLS FIRST, lat, lon, gamma_cps) AS seq,
    detector_id, epoch_s, lat, lon, gamma_cps
FROM kept JOIN busiest USING (detector_id)
