-- The records of every delivered file, with the header as row 0. Fields are null if quoting is broken.
WITH split AS (
    SELECT file_id, regexp_extract_all(body, '(?:[^"\n]|"[^"]*"?)+\n?|\n') AS texts FROM export_files
), records AS (
    SELECT file_id, generate_subscripts(texts, 1) - 1 AS row_no, regexp_replace(unnest(texts), '\r?\n$', '') AS text
    FROM split
)
SELECT file_id, row_no, CASE
    WHEN regexp_full_match(',' || text, '(?:,(?:(?:"[^"]*")+|[^",]*))+') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || text, ',((?:"[^"]*")+|[^",]*)', 1)
    ]
END AS fields
FROM records
