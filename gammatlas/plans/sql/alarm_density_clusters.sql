-- Alarm spots as cores, borders and noise, with the cluster that they belong to.
WITH RECURSIVE kept AS (
    SELECT *,
        lat::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lat,
        lon::VARCHAR::DECIMAL(12, 5)::DOUBLE AS rounded_lon
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
spots AS (
    SELECT row_number() OVER (ORDER BY rounded_lat, rounded_lon) AS id,
        rounded_lat AS lat, rounded_lon AS lon, count(*) AS n_alarms
    FROM kept
    WHERE gamma_cps > (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) FROM kept)
    GROUP BY rounded_lat, rounded_lon
),
near AS (
    SELECT a.id, b.id AS other, b.n_alarms
    FROM spots AS a JOIN spots AS b ON b.lat BETWEEN a.lat - 0.00005 AND a.lat + 0.00005
    WHERE sqrt((111195 * (a.lat - b.lat)) ** 2 + (85044 * (a.lon - b.lon)) ** 2) <= 5
),
cores AS (
    SELECT id FROM near GROUP BY id HAVING sum(n_alarms) >= 10
),
links AS (
    SELECT id, other FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)
),
reached AS (
    SELECT id AS origin, id FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
),
members AS (
    SELECT other AS id, min(origin) AS cluster FROM reached JOIN near USING (id) GROUP BY other
)
SELECT spots.lat, spots.lon, spots.n_alarms,
    CASE WHEN spots.id IN (FROM cores) THEN 'core' WHEN cluster > 0 THEN 'border' ELSE 'noise' END
        AS kind,
    first_core.lat AS cluster_lat, first_core.lon AS cluster_lon
FROM spots LEFT JOIN members USING (id) LEFT JOIN spots AS first_core ON first_core.id = cluster
