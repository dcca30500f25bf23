-- Campus readings below the upper fence of the whole fleet's quartiles.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
quartiles AS (
    SELECT quantile_cont(gamma_cps, 0.25) AS q1, quantile_cont(gamma_cps, 0.75) AS q3 FROM kept
)
SELECT *
FROM kept
WHERE gamma_cps < (SELECT q3 + 1.5e0 * (q3 - q1) FROM quartiles)
