-- Per detector, the rows that each cleaning rule removes.
WITH judged AS (
    SELECT *,
        CASE
            WHEN (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS NOT TRUE THEN 'position'
            WHEN lat = 0 AND lon = 0 THEN 'position'
            WHEN lat <= 40.109028e0 OR lat >= 40.116430e0 THEN 'campus'
            WHEN lon <= -88.230338e0 OR lon >= -88.222401e0 THEN 'campus'
            WHEN (gamma_cps > 0) IS NOT TRUE THEN 'count'
            WHEN (epoch_s >= 1000000000 AND epoch_s < 2000000000) IS NOT TRUE THEN 'time'
            WHEN gamma_cps >= 91 THEN 'high'
        END AS fault
    FROM readings
)
SELECT detector_id, count(*) AS n_rows,
    count(*) FILTER (fault = 'position') AS n_no_position,
    count(*) FILTER (fault = 'campus') AS n_off_campus,
    count(*) FILTER (fault = 'count') AS n_bad_count,
    count(*) FILTER (fault = 'time') AS n_bad_time,
    count(*) FILTER (fault = 'high') AS n_high,
    count(*) FILTER (fault IS NULL) AS n_background,
    count(*) - count(DISTINCT row(lat, lon, gamma_cps, neutron_cps, epoch_s)) AS n_repeats
FROM judged
GROUP BY detector_id
