-- The background by local weekday and hour.
WITH kept AS (
    SELECT *,
        timezone('America/Chicago', to_timestamp(epoch_s)) AS local_time
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
)
SELECT isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
    count(*) AS n_readings, count(DISTINCT local_time::DATE) AS n_days, avg(gamma_cps) AS avg_gamma
FROM kept
GROUP BY ALL
