-- Runs of a detector's high readings with no pause above 30 seconds.
WITH kept AS (
    SELECT *,
        epoch_s - lag(epoch_s, 1, 0) OVER (PARTITION BY detector_id ORDER BY epoch_s) > 30 AS opens
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps >= 91
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY detector_id ORDER BY epoch_s) AS episode FROM kept
)
SELECT detector_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_readings,
    max(gamma_cps) AS peak_gamma
FROM numbered
GROUP BY detector_id, episode
