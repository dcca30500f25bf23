-- The points strictly inside each distinct rectangle.
WITH rectangles AS (
    SELECT least(x1, x2) AS x_min, least(y1, y2) AS y_min,
        greatest(x1, x2) AS x_max, greatest(y1, y2) AS y_max, count(*) AS n_copies
    FROM map_boxes
    WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
    GROUP BY ALL
)
SELECT x_min, y_min, x_max, y_max, n_copies, count(x) AS n_points
FROM rectangles LEFT JOIN map_points ON x > x_min AND x < x_max AND y > y_min AND y < y_max
GROUP BY ALL
