-- Alarms, and whether another detector alarmed within 30 m and a minute.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
alarms AS (
    SELECT detector_id, epoch_s, lat, lon, max(gamma_cps) AS peak_gamma
    FROM kept
    WHERE gamma_cps > (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) FROM kept)
    GROUP BY ALL
)
SELECT *,
    EXISTS (
        SELECT 1
        FROM alarms AS b
        WHERE b.epoch_s BETWEEN a.epoch_s - 60 AND a.epoch_s + 60
            AND b.detector_id <> a.detector_id
            AND sqrt((111195 * (a.lat - b.lat)) ** 2 + (85044 * (a.lon - b.lon)) ** 2) <= 30
    ) AS confirmed
FROM alarms AS a
