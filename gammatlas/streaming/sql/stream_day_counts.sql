-- West-campus readings per day.
WITH kept AS (
    SELECT *,
        DATE '1970-01-01' + (epoch_s // 86400)::INT AS utc_day
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.223750e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
)
SELECT utc_day, count(*) AS n_readings, min(epoch_s) AS first_s, max(epoch_s) AS last_s
FROM kept
GROUP BY utc_day
