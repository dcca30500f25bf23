-- The campus heat map of the archive and all valid uploads.
WITH split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_text, ',')] AS f
    FROM upload_lines
),
judged AS (
    SELECT *,
        CASE
            WHEN len(f) NOT IN (6, 4103) THEN 'field_count'
            WHEN f[1] = '' THEN 'detector'
            WHEN NOT regexp_full_match(f[2], '-?[0-9]{1,3}([.][0-9]+)?') THEN 'position'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,3}([.][0-9]+)?') THEN 'position'
            WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,9}') THEN 'counts'
            WHEN f[5] <> '' AND NOT regexp_full_match(f[5], '-?[0-9]{1,9}') THEN 'counts'
            WHEN NOT regexp_full_match(f[6], '1[0-9]{9}') THEN 'time'
            WHEN false IN [regexp_full_match(n, '[0-9]{1,9}') FOR n IN f[7:]] THEN 'spectrum'
            ELSE 'ok'
        END AS verdict
    FROM split
),
valid AS (
    SELECT file_name, line_no, received_at, f[7:] AS channels,
        f[1] AS detector_id, TRY_CAST(f[2] AS DOUBLE) AS lat, TRY_CAST(f[3] AS DOUBLE) AS lon,
        TRY_CAST(f[4] AS INT) AS gamma_cps, TRY_CAST(f[5] AS INT) AS neutron_cps,
        TRY_CAST(f[6] AS BIGINT) AS epoch_s
    FROM judged
    WHERE verdict = 'ok'
),
records AS (
    SELECT lat, lon, gamma_cps, false AS is_upload FROM readings
    UNION ALL
    SELECT lat, lon, gamma_cps, true FROM valid
),
kept AS (
    SELECT *,
        floor((lat - 40.109028e0) / 0.0005e0)::INT AS lat_key,
        floor((lon + 88.230338e0) / 0.0005e0)::INT AS lon_key
    FROM records
    WHERE gamma_cps > 0 AND gamma_cps < 91
        AND lat > 40.109028e0 AND lat < 40.116430e0 AND lon > -88.230338e0 AND lon < -88.222401e0
)
SELECT lat_key, lon_key, count(*) AS n_readings, count(*) FILTER (is_upload) AS n_uploaded,
    avg(gamma_cps) AS avg_gamma
FROM kept
GROUP BY ALL
