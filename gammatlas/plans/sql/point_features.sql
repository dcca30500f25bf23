-- Background readings as features in local metres.
WITH kept AS (
    SELECT *,
        85044 * (lon + 88.23033e0) AS x,
        111195 * (lat - 40.109028e0) AS y
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.10902e0 AND lat < 40.116430e0 AND lon > -88.23033e0 AND lon < -88.223750e0
)
SELECT detector_id, epoch_s, lat, lon,
    {'point': {'x': x, 'y': y}, 'value': gamma_cps::DOUBLE} AS feature,
    [x, y, x * x, x * y, y * y] AS drift
FROM kept
