-- The inverse-square-distance mean of the readings within 30 m of each lattice site.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.10902e0 AND lat < 40.116430e0 AND lon > -88.23033e0 AND lon < -88.223750e0
),
sites AS (
    SELECT (n // 66)::INT AS i, (n % 66)::INT AS j,
        (40109028 + 100 * i) / 1e6 AS site_lat, (-88230330 + 100 * j) / 1e6 AS site_lon
    FROM range(75 * 66) AS numbers(n)
),
in_reach AS (
    SELECT i, j, detector_id, gamma_cps,
        sqrt((111195 * (lat - site_lat)) ** 2 + (85044 * (lon - site_lon)) ** 2) AS distance
    FROM sites JOIN kept ON lat BETWEEN site_lat - 0.0003 AND site_lat + 0.0003
    WHERE distance <= 30
)
SELECT i, j, count(distance) AS n_readings,
    coalesce(
        avg(gamma_cps) FILTER (distance <= 0.001),
        sum(gamma_cps / distance ** 2) / sum(1 / distance ** 2)
    ) AS prediction
FROM sites LEFT JOIN in_reach USING (i, j)
GROUP BY ALL
