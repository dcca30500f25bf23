-- Positions that hold at least a thousandth of the readings.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT lat, lon, count(*) AS n_estimate
FROM kept
GROUP BY lat, lon
HAVING 1000 * count(*) >= (SELECT count(*) FROM kept)
