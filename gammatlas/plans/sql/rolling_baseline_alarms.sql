-- Readings that are alarms against their detector's previous minute.
SELECT detector_id, epoch_s, lat, lon, gamma_cps,
    count(*) OVER last_minute AS n_baseline, avg(gamma_cps) OVER last_minute AS baseline_gamma
FROM readings
WHERE detector_id IS NOT NULL AND gamma_cps > 0 AND epoch_s >= 1000000000 AND epoch_s < 2000000000
WINDOW last_minute AS (
    PARTITION BY detector_id ORDER BY epoch_s RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING
)
QUALIFY n_baseline >= 10 AND gamma_cps > baseline_gamma + 3 * sqrt(baseline_gamma)
