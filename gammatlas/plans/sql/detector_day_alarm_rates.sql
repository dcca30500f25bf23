-- The three-sigma rule per detector and day.
WITH kept AS (
    SELECT *,
        DATE '1970-01-01' + (epoch_s // 86400)::INT AS utc_day
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
compared AS (
    SELECT *, avg(gamma_cps) OVER (PARTITION BY detector_id, utc_day) AS mean_gamma,
        mean_gamma + 3 * sqrt(mean_gamma) AS threshold
    FROM kept
)
SELECT detector_id, utc_day, count(*) AS n_readings, mean_gamma, threshold,
    count(*) FILTER (gamma_cps > threshold) AS n_alarms, n_alarms / n_readings AS alarm_rate
FROM compared
GROUP BY detector_id, utc_day, mean_gamma, threshold
