-- A logbook of campus readings per detector and day.
WITH kept AS (
    SELECT *,
        CASE
            WHEN epoch_s >= 1000000000 AND epoch_s < 2000000000 THEN epoch_ms(epoch_s * 1000)
        END AS moment
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT detector_id, moment::DATE AS utc_day, count(*) AS n_readings,
    strftime(min(moment), '%H:%M:%S') AS first_time, strftime(max(moment), '%H:%M:%S') AS last_time,
    avg(gamma_cps) AS avg_gamma
FROM kept
GROUP BY ALL
