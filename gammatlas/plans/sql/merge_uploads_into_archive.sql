-- The archive after the last upload of each detector and second has replaced its rows.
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
winners AS (
    SELECT detector_id, lat, lon, gamma_cps, neutron_cps, epoch_s
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY detector_id, epoch_s ORDER BY received_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'archive' AS origin FROM readings ANTI JOIN winners USING (detector_id, epoch_s)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN readings USING (detector_id, epoch_s)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN readings USING (detector_id, epoch_s)
