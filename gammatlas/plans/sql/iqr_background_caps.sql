-- Each detector's quartiles, the cap that follows, and the readings below it.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
caps AS (
    SELECT detector_id, count(*) AS n_readings, quantile_cont(gamma_cps, 0.25) AS q1,
        quantile_cont(gamma_cps, 0.75) AS q3, q3 + 1.5e0 * (q3 - q1) AS cap
    FROM kept
    GROUP BY detector_id
)
SELECT caps.*, count(*) FILTER (gamma_cps < cap) AS n_background,
    avg(gamma_cps) FILTER (gamma_cps < cap) AS avg_background
FROM caps JOIN kept USING (detector_id)
GROUP BY ALL
