WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda k: array_to_string(words[k:k + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM common JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n_shared >= 80 * (one.n + other.n - n_shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
