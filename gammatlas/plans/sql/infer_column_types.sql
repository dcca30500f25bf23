-- The kinds of values, and the narrowest type, of every CSV column.
WITH fields AS (
    SELECT (generate_subscripts(f, 1) - 1)::INT AS field_no, trim(unnest(f), ' ') AS field
    FROM (SELECT string_split(raw_text, ',') AS f FROM upload_lines)
),
kinds AS (
    SELECT field_no,
        CASE
            WHEN field = '' THEN 'empty'
            WHEN NOT regexp_full_match(field, '-?[0-9]+([.][0-9]+)?') THEN 'text'
            WHEN contains(field, '.') OR TRY_CAST(field AS BIGINT) IS NULL THEN 'double'
            WHEN TRY_CAST(field AS INT) IS NULL THEN 'bigint'
            ELSE 'int'
        END AS kind
    FROM fields
)
SELECT field_no,
    count(*) FILTER (kind = 'empty') AS n_empty,
    count(*) FILTER (kind = 'int') AS n_int,
    count(*) FILTER (kind = 'bigint') AS n_bigint,
    count(*) FILTER (kind = 'double') AS n_double,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE
        WHEN n_text > 0 THEN 'string'
        WHEN n_double > 0 THEN 'double'
        WHEN n_bigint > 0 THEN 'bigint'
        WHEN n_int > 0 THEN 'int'
        ELSE 'string'
    END AS inferred_type
FROM kinds
GROUP BY field_no
