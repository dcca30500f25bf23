-- The campus mean, its spread and both alarm thresholds.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT count(*) AS n_readings, avg(gamma_cps) AS mean_gamma, stddev_pop(gamma_cps) AS stddev_gamma,
    mean_gamma + 3 * sqrt(mean_gamma) AS poisson_trigger,
    mean_gamma + 3 * stddev_gamma AS stddev_trigger
FROM kept
