-- The blurred count rate on the campus canvas.
WITH kept AS (
    SELECT *,
        floor((lon + 88.230338e0) / (88.230338e0 - 88.222401e0) * 800)::INT AS px,
        floor((40.116430e0 - lat) / (40.116430e0 - 40.109028e0) * 500)::INT AS py
    FROM readings
    WHERE gamma_cps > 0
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
),
spread AS (
    SELECT *, exp(-0.18e0 * (dx * dx + dy * dy)) AS w
    FROM (
        SELECT *, unnest(range(-5, 6))::INT AS dy
        FROM (SELECT *, unnest(range(-5, 6))::INT AS dx FROM kept)
    )
    WHERE px + dx BETWEEN 0 AND 799 AND py + dy BETWEEN 0 AND 499
),
blurred AS (
    SELECT px + dx AS px, py + dy AS py, sum(w) AS weight, sum(w * gamma_cps) / sum(w) AS gamma
    FROM spread
    GROUP BY 1, 2
)
SELECT *, gamma / max(gamma) OVER () AS heat
FROM blurred
