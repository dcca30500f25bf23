-- Each cell's mean count once repeated removal of alarms has ended.
WITH RECURSIVE kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0005e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0005e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
passes AS (
    SELECT lat_key, lon_key, 0 AS pass, count(*) AS n, avg(gamma_cps) AS mean
    FROM kept
    GROUP BY lat_key, lon_key
    UNION ALL
    SELECT lat_key, lon_key, pass + 1, count(*), avg(gamma_cps)
    FROM passes JOIN kept USING (lat_key, lon_key)
    WHERE gamma_cps <= mean + 3 * sqrt(mean)
    GROUP BY lat_key, lon_key, pass, n
    HAVING count(*) < n
)
SELECT lat_key, lon_key, max(n) AS n_readings, min(n) AS n_remaining,
    arg_max(mean, pass) AS background, max(pass) AS n_rounds
FROM passes
GROUP BY ALL
