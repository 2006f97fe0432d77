-- uses: delivered_records
WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS raw_name
    FROM delivered_records
    WHERE row_no = 0
), cleaned AS (
    SELECT *, regexp_replace(raw_name, '[^\pL\pN_]', '_', 'g') AS column_name FROM headers
)
SELECT *, count(*) OVER (PARTITION BY file_id, lower(column_name)) > 1 AS clashes FROM cleaned
