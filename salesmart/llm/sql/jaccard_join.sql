WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a
    JOIN members AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id
FROM sets
