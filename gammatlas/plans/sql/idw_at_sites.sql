-- The inverse-square-distance mean of the twelve measured positions nearest to each site.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
samples AS (
    SELECT lat AS sample_lat, lon AS sample_lon, count(*) AS n_readings, avg(gamma_cps) AS avg_gamma
    FROM kept
    GROUP BY ALL
),
closest AS (
    SELECT site_id, samples.*,
        sqrt((111195 * (lat - sample_lat)) ** 2 + (85044 * (lon - sample_lon)) ** 2) AS distance_m,
        row_number() OVER (PARTITION BY site_id ORDER BY distance_m, sample_lat, sample_lon) AS k
    FROM target_sites JOIN samples ON sample_lat BETWEEN lat - 0.0005 AND lat + 0.0005
    WHERE distance_m <= 50
    QUALIFY k <= 12
)
SELECT site_id, count(k) AS n_samples,
    coalesce(
        avg(avg_gamma) FILTER (distance_m = 0),
        sum(avg_gamma / distance_m ** 2) / sum(1 / distance_m ** 2)
    ) AS prediction
FROM target_sites LEFT JOIN closest USING (site_id)
GROUP BY site_id
