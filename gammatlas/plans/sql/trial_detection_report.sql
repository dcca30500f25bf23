-- Whether and how soon the three-sigma rule found each exercise's source.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
judged AS (
    SELECT *, gamma_cps > (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) FROM kept) AS is_alarm
    FROM kept
)
SELECT trial_id, count(gamma_cps) AS n_readings, count(*) FILTER (is_alarm) AS n_alarms,
    max(gamma_cps) AS peak_gamma, min(epoch_s - start_s) FILTER (is_alarm) AS delay_s,
    CASE WHEN n_readings = 0 THEN 'unvisited' WHEN n_alarms = 0 THEN 'missed' ELSE 'found' END
        AS outcome
FROM source_trials LEFT JOIN judged
    ON lat > south AND lat < north AND lon > west AND lon < east
    AND epoch_s > start_s AND epoch_s < end_s AND NOT isnan(north) AND NOT isnan(east)
GROUP BY trial_id
