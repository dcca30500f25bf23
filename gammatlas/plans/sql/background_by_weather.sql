-- The background under each kind of weather.
WITH kept AS (
    SELECT *,
        DATE '1970-01-01' + (epoch_s // 86400)::INT AS utc_day
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
labels AS (
    SELECT obs_date AS utc_day, min(lower(trim(weather, ' '))) AS weather
    FROM daily_weather
    WHERE trim(weather, ' ') <> ''
    GROUP BY obs_date
)
SELECT coalesce(weather, 'unknown') AS weather, count(DISTINCT utc_day) AS n_days,
    count(*) AS n_readings, avg(gamma_cps) AS avg_gamma, stddev_pop(gamma_cps) AS stddev_gamma,
    avg(gamma_cps) / (SELECT avg(gamma_cps) FROM kept) AS ratio_to_all
FROM kept LEFT JOIN labels USING (utc_day)
GROUP BY 1
