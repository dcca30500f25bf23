-- The readings of the exercise area from January to April.
SELECT detector_id, lat, lon, gamma_cps, epoch_s
FROM readings
WHERE gamma_cps > 0
    AND lat > 40.109630e0 AND lat < 40.112900e0 AND lon > -88.229000e0 AND lon < -88.223800e0
    AND epoch_s > 1451606400 AND epoch_s < 1462060800
