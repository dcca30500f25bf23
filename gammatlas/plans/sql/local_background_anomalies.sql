-- Cells with alarms against their own background.
WITH kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0001e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0001e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
compared AS (
    SELECT *, count(*) OVER cell AS n_readings,
        coalesce(
            avg(gamma_cps) FILTER (gamma_cps < 91) OVER cell,
            avg(gamma_cps) FILTER (gamma_cps < 91) OVER ()
        ) AS background
    FROM kept
    WINDOW cell AS (PARTITION BY lat_key, lon_key)
)
SELECT lat_key, lon_key, background, n_readings, count(*) AS n_alarms,
    max(gamma_cps) AS peak_gamma, min(epoch_s) AS first_s, max(epoch_s) AS last_s
FROM compared
WHERE gamma_cps > background + 3 * sqrt(background)
GROUP BY ALL
