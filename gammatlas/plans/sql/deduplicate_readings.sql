-- One reading per detector and second.
WITH versions AS (
    SELECT *, count(*) AS n
    FROM readings
    WHERE detector_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
)
SELECT detector_id, lat, lon, gamma_cps, neutron_cps, epoch_s,
    (sum(n) OVER same_second)::BIGINT AS n_copies, count(*) OVER same_second AS n_versions
FROM versions
WINDOW same_second AS (PARTITION BY detector_id, epoch_s)
QUALIFY row_number() OVER (
    same_second
    ORDER BY gamma_cps DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
        neutron_cps DESC NULLS LAST
) = 1
