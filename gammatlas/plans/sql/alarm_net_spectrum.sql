-- The mean spectrum of high readings less that of the background.
WITH kept AS (
    SELECT *,
        gamma_cps >= 91 AS is_high,
        coalesce(len(spectrum) = 4097 AND len([n FOR n IN spectrum IF n >= 0]) = 4097, false)
            AS is_sound
    FROM spectral_readings
    WHERE gamma_cps > 0
),
entries AS (
    SELECT is_high, generate_subscripts(spectrum, 1) - 1 AS channel, unnest(spectrum) AS n
    FROM kept
    WHERE is_sound
)
SELECT channel::INT AS channel, coalesce(sum(n) FILTER (is_high), 0)::BIGINT AS high_counts,
    coalesce(sum(n) FILTER (NOT is_high), 0)::BIGINT AS background_counts,
    avg(n) FILTER (is_high) - avg(n) FILTER (NOT is_high) AS net_cps
FROM range(4097) AS channels(channel) LEFT JOIN entries USING (channel)
GROUP BY ALL
