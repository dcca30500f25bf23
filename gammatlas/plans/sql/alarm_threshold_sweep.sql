-- Hits and false alarms of two backgrounds at eight thresholds.
WITH kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0001e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0001e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
),
labelled AS (
    SELECT gamma_cps, avg(gamma_cps) OVER () AS campus,
        avg(gamma_cps) FILTER (gamma_cps < 91) OVER (PARTITION BY lat_key, lon_key) AS cell,
        EXISTS (
            SELECT 1
            FROM source_trials
            WHERE lat > south AND lat < north AND lon > west AND lon < east
                AND epoch_s > start_s AND epoch_s < end_s AND NOT isnan(north) AND NOT isnan(east)
        ) AS positive
    FROM kept
),
judged AS (
    SELECT baseline, k, positive, gamma_cps > b + k * sqrt(b) AS alarm
    FROM (
        SELECT *, unnest(['campus', 'cell']) AS baseline,
            unnest([campus, coalesce(cell, campus)]) AS b
        FROM (SELECT *, unnest(range(1, 9))::INT AS k FROM labelled)
    )
),
rules AS (
    SELECT unnest(['campus', 'cell']) AS baseline, k::INT AS k FROM range(1, 9) AS sigmas(k)
)
SELECT baseline, k,
    count(*) FILTER (positive AND alarm) AS true_pos,
    count(*) FILTER (positive AND NOT alarm) AS false_neg,
    count(*) FILTER (NOT positive AND alarm) AS false_pos,
    count(*) FILTER (NOT positive AND NOT alarm) AS true_neg,
    true_pos / nullif(true_pos + false_neg, 0) AS hit_rate,
    false_pos / nullif(false_pos + true_neg, 0) AS false_alarm_rate
FROM rules LEFT JOIN judged USING (baseline, k)
GROUP BY baseline, k
