-- The pixels of the mainland that hold points, with their colour.
WITH dots AS (
    SELECT least(floor((x + 126.790180e0) / (126.790180e0 - 64.630926e0) * 1000), 999)::INT AS px,
        least(floor((50 - y) / (50 - 24.863836e0) * 600), 599)::INT AS py,
        count(*) AS n_points
    FROM map_points
    WHERE x BETWEEN -126.790180e0 AND -64.630926e0 AND y BETWEEN 24.863836e0 AND 50
    GROUP BY ALL
)
SELECT *, 255 AS red, (255 - 255 * n_points // max(n_points) OVER ())::INT AS green,
    255 AS blue, 255 AS alpha
FROM dots
