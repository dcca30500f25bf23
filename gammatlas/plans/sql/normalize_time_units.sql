-- All readings with their time in whole seconds.
WITH scaled AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(epoch_s::VARCHAR, '1([0-9]{3}){3,6}')
            THEN ['s', 'ms', 'us', 'ns'][(length(epoch_s::VARCHAR) - 7) // 3]
        END AS unit
    FROM readings
)
SELECT detector_id, lat, lon, gamma_cps, neutron_cps,
    CASE WHEN unit IS NOT NULL THEN left(epoch_s::VARCHAR, 10)::BIGINT END AS epoch_s,
    epoch_s AS raw_time, coalesce(unit, 'unknown') AS time_unit
FROM scaled
