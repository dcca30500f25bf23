-- Minutes in which both of a detector's counts are well above its mean.
WITH kept AS (
    SELECT *,
        avg(gamma_cps) OVER (PARTITION BY detector_id) AS gamma_mean,
        avg(neutron_cps) OVER (PARTITION BY detector_id) AS neutron_mean
    FROM readings
    WHERE detector_id IS NOT NULL
        AND gamma_cps > 0
        AND neutron_cps >= 0
        AND epoch_s >= 1000000000 AND epoch_s < 2000000000
)
SELECT detector_id, epoch_s // 60 * 60 AS minute_s, count(*) AS n_readings,
    sum(gamma_cps)::BIGINT AS gamma_sum, sum(neutron_cps)::BIGINT AS neutron_sum,
    count(*) * max(gamma_mean) AS gamma_expected, count(*) * max(neutron_mean) AS neutron_expected
FROM kept
GROUP BY detector_id, minute_s
HAVING neutron_sum >= 3
    AND gamma_sum > gamma_expected + 3 * sqrt(gamma_expected)
    AND neutron_sum > neutron_expected + 3 * sqrt(neutron_expected)
