-- Every reading with each zone that contains it.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
edges AS (
    SELECT zone_id, ring[k].lat AS y1, ring[k].lon AS x1,
        ring[k % len(ring) + 1].lat AS y2, ring[k % len(ring) + 1].lon AS x2
    FROM (SELECT *, unnest(generate_series(1, len(ring))) AS k FROM survey_zones)
    WHERE len(ring) >= 3
        AND len([v FOR v IN ring IF isfinite(v.lat) AND isfinite(v.lon)]) = len(ring)
),
sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) AS side
    FROM (SELECT DISTINCT lat, lon FROM kept)
    JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
),
contained AS (
    SELECT zone_id, lat, lon
    FROM sides
    GROUP BY ALL
    HAVING count_if((y1 > lat) <> (y2 > lat) AND side * sign(y2 - y1) > 0) % 2 = 1
        AND NOT bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT zone_id, zone_name, detector_id, lat, lon, gamma_cps, epoch_s
FROM kept JOIN contained USING (lat, lon) JOIN survey_zones USING (zone_id)
