-- The blurred density of rectangles over the mainland.
WITH ordered AS (
    SELECT least(x1, x2) AS w, greatest(x1, x2) AS e, least(y1, y2) AS s, greatest(y1, y2) AS n
    FROM map_boxes
    WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
),
spans AS (
    SELECT least(greatest(floor((w + 126.790180e0) / (126.790180e0 - 64.630926e0) * 800), 0), 799)
            ::INT AS first_px,
        least(floor((e + 126.790180e0) / (126.790180e0 - 64.630926e0) * 800), 799)::INT AS last_px,
        least(greatest(floor((50 - n) / (50 - 24.863836e0) * 500), 0), 499)::INT AS first_py,
        least(floor((50 - s) / (50 - 24.863836e0) * 500), 499)::INT AS last_py
    FROM ordered
    WHERE e >= -126.790180e0 AND w <= -64.630926e0 AND n >= 24.863836e0 AND s <= 50
),
covered AS (
    SELECT px, py, count(*) AS n
    FROM (
        SELECT px, unnest(generate_series(first_py, last_py))::INT AS py
        FROM (SELECT *, unnest(generate_series(first_px, last_px))::INT AS px FROM spans)
    )
    GROUP BY ALL
),
spread AS (
    SELECT *, exp(-0.18e0 * (dx * dx + dy * dy)) AS w
    FROM (
        SELECT *, unnest(range(-5, 6))::INT AS dy
        FROM (SELECT *, unnest(range(-5, 6))::INT AS dx FROM covered)
    )
    WHERE px + dx BETWEEN 0 AND 799 AND py + dy BETWEEN 0 AND 499
),
blurred AS (
    SELECT px + dx AS px, py + dy AS py, sum(n * (dx = 0 AND dy = 0)::INT)::BIGINT AS n_covering,
        sum(n * w) / list_sum([exp(-0.18e0 * d * d) FOR d IN range(-5, 6)]) ** 2 AS intensity
    FROM spread
    GROUP BY 1, 2
)
SELECT *, intensity / max(intensity) OVER () AS heat
FROM blurred
