-- The ten days with most and with fewest west-campus readings, with their weather.
WITH kept AS (
    SELECT *,
        DATE '1970-01-01' + (epoch_s // 86400)::INT AS utc_day
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.223750e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
labels AS (
    SELECT obs_date AS utc_day, min(lower(trim(weather, ' '))) AS weather
    FROM daily_weather
    WHERE trim(weather, ' ') <> ''
    GROUP BY obs_date
),
days AS (
    SELECT utc_day, count(*) AS n_readings FROM kept GROUP BY utc_day
),
ranked AS (
    SELECT 'busiest' AS ranking, row_number() OVER (ORDER BY n_readings DESC, utc_day) AS place, *
    FROM days
    UNION ALL
    SELECT 'quietest', row_number() OVER (ORDER BY n_readings, utc_day), *
    FROM days
)
SELECT ranking, place::INT AS place, utc_day, strftime(utc_day, '%d-%m-%Y ') AS day_label,
    n_readings, weather
FROM ranked LEFT JOIN labels USING (utc_day)
WHERE place <= 10
