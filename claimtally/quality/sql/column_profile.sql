-- uses: export_cells
WITH counted AS (
    SELECT table_name, column_name, value, count(*) FILTER (is_cell) AS cells FROM export_cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(max(cells) FILTER (value IS NULL), 0) AS missing,
    count(value) AS distinct_values,
    max(length(value)) AS max_length,
    first(value ORDER BY cells DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
