-- Groups of touching two-metre cells whose mean count is an alarm.
WITH RECURSIVE kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.00002e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.00002e0)::INT AS lon_key
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
hot AS (
    SELECT 1000 * lat_key + lon_key AS id, count(*) AS n, sum(gamma_cps) AS total,
        max(gamma_cps) AS peak
    FROM kept
    GROUP BY id
    HAVING avg(gamma_cps) > (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) FROM kept)
),
touching AS (
    SELECT *
    FROM (SELECT id, id + unnest([-1001, -1000, -999, -1, 1, 999, 1000, 1001]) AS other FROM hot)
    WHERE other IN (SELECT id FROM hot)
),
reached AS (
    SELECT id AS origin, id FROM hot WHERE id NOT IN (SELECT id FROM touching WHERE other < id)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (id)
),
regions AS (
    SELECT id, min(origin) AS region FROM reached GROUP BY id
)
SELECT region // 1000 AS lat_key, region % 1000 AS lon_key, count(*) AS n_cells,
    sum(n)::BIGINT AS n_readings, sum(total) / sum(n) AS avg_gamma, max(peak) AS peak_gamma
FROM hot JOIN regions USING (id)
GROUP BY region
