WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        row_no,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    QUALIFY len(shingle) = 5 OR place = 0
),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY row_no, doc_id
),
entries AS (SELECT row_no, size, shingle FROM shingles JOIN sets USING (row_no)),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM entries AS a
    JOIN entries AS b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached (row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (row_no)
)
SELECT sets.doc_id, size AS n_shingles, component_id
FROM sets
JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
