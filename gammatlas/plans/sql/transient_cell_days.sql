-- Days on which a cell was hot against its other days.
WITH kept AS (
    SELECT *,
        DATE '1970-01-01' + (epoch_s // 86400)::INT AS utc_day,
        floor((lat - 40.109028e0) / 0.0005e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0005e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
days AS (
    SELECT lat_key, lon_key, utc_day, count(*) AS n_day, avg(gamma_cps) AS day_gamma,
        (sum(count(*)) OVER other_days)::BIGINT AS n_other,
        sum(sum(gamma_cps)) OVER other_days / n_other AS other_gamma
    FROM kept
    GROUP BY lat_key, lon_key, utc_day
    WINDOW other_days AS (
        PARTITION BY lat_key, lon_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT *
FROM days
WHERE n_day >= 5 AND n_other >= 5 AND day_gamma > other_gamma + 3 * sqrt(other_gamma)
