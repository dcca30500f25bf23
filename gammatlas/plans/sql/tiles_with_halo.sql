-- The readings that each of the nine tiles owns, and those in its margin.
WITH kept AS (
    SELECT *
    FROM readings
    WHERE gamma_cps > 0 AND gamma_cps < 91
),
tiles AS (
    SELECT (n // 3)::INT AS tile_row, (n % 3)::INT AS tile_col,
        [40.109028, 40.111495, 40.113962, 40.116430] AS lats,
        [-88.230330, -88.228137, -88.225944, -88.223751] AS lons,
        lats[tile_row + 1] AS south, lats[tile_row + 2] AS north,
        lons[tile_col + 1] AS west, lons[tile_col + 2] AS east
    FROM range(9) AS numbers(n)
)
SELECT tile_row, tile_col,
    count(*) FILTER (lat >= south AND lat < north AND lon >= west AND lon < east) AS n_owned,
    count(lat) - n_owned AS n_halo, avg(gamma_cps) AS avg_gamma
FROM tiles LEFT JOIN kept
    ON lat >= south - 0.0005 AND lat < north + 0.0005
    AND lon >= west - 0.0005 AND lon < east + 0.0005
GROUP BY tile_row, tile_col
