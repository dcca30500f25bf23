-- The ten earliest raw records.
SELECT
    (row_number() OVER (ORDER BY epoch_s, detector_id, lat, lon, gamma_cps, neutron_cps))::INT
        AS place,
    *
FROM readings
QUALIFY place <= 10
