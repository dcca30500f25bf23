-- The busiest detector's mean background at each position on the central lawn.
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
SELECT (lat - 40.111471e0) / 0.0005e0 AS lat_key, (lon + 88.227652e0) / 0.0005e0 AS lon_key,
    avg(gamma_cps) AS avg_gamma
FROM kept JOIN busiest USING (detector_id)
WHERE gamma_cps < 91
    AND lat > 40.111471e0 AND lat < 40.112206e0 AND lon > -88.227652e0 AND lon < -88.226517e0
GROUP BY lat, lon
