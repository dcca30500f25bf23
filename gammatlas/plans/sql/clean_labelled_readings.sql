-- Clean campus readings with day, clock time and rounded position.
WITH kept AS (
    SELECT *,
        CASE
            WHEN epoch_s >= 1000000000 AND epoch_s < 2000000000 THEN epoch_ms(epoch_s * 1000)
        END AS moment,
        lat::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lat,
        lon::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lon
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT detector_id, lat, lon, gamma_cps, epoch_s, moment::DATE AS utc_day,
    strftime(moment, '%d-%m-%Y ') AS day_label, strftime(moment, '%H:%M:%S') AS time_of_day,
    rounded_lat, rounded_lon
FROM kept
