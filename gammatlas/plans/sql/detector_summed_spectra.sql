-- Each detector's sound spectra added up, and the counts of faulty ones.
WITH kept AS (
    SELECT *,
        coalesce(len(spectrum) = 4097 AND len([n FOR n IN spectrum IF n >= 0]) = 4097, false)
            AS is_sound
    FROM spectral_readings
    WHERE detector_id IS NOT NULL
),
channels AS (
    SELECT detector_id, channel, sum(n)::BIGINT AS total
    FROM (
        SELECT detector_id, generate_subscripts(spectrum, 1) AS channel, unnest(spectrum) AS n
        FROM kept
        WHERE is_sound
    )
    GROUP BY ALL
),
sums AS (
    SELECT detector_id, list(total ORDER BY channel) AS summed FROM channels GROUP BY detector_id
),
tallies AS (
    SELECT detector_id, count(*) FILTER (is_sound) AS n_sound,
        count(*) FILTER (NOT is_sound) AS n_unsound,
        count(*) FILTER (is_sound AND gamma_cps IS DISTINCT FROM list_sum(spectrum)) AS n_mismatched
    FROM kept
    GROUP BY detector_id
)
SELECT *
FROM tallies LEFT JOIN sums USING (detector_id)
