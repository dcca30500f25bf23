-- Summary statistics of four measures per detector.
WITH kept AS (
    SELECT *,
        unnest(['lat', 'lon', 'gamma_cps', 'epoch_s']) AS measure,
        unnest([lat, lon, gamma_cps::DOUBLE, epoch_s::DOUBLE]) AS value
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT detector_id, measure, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM kept
GROUP BY ALL
