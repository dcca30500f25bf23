-- Each detector's counts in five-minute windows that start every minute.
WITH kept AS (
    SELECT *,
        epoch_s // 60 * 60 - unnest([0, 60, 120, 180, 240]) AS window_s
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
)
SELECT detector_id, window_s, count(*) AS n_readings, avg(gamma_cps) AS avg_gamma,
    max(gamma_cps) AS max_gamma, count(*) FILTER (gamma_cps >= 91) AS n_high
FROM kept
GROUP BY ALL
