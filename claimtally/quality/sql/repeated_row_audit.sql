-- uses: visit_rows, line_rows
WITH groups (table_name, copies, cents) AS (
    SELECT 'patients', count(*), 0 FROM patients GROUP BY id
    UNION ALL SELECT 'payers', count(*), 0 FROM payers GROUP BY id
    UNION ALL SELECT 'encounters', count(*), max(cost) FROM visit_rows GROUP BY encounter_id
    UNION ALL SELECT 'claims_transactions', count(*), max(charged) FROM line_rows GROUP BY line_id
    UNION ALL SELECT 'conditions', copies, 0
    FROM (SELECT nullif(COLUMNS(*), ''), count(*) AS copies FROM conditions GROUP BY ALL)
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS distinct_rows,
    count(*) FILTER (copies > 1) AS repeated_rows,
    coalesce(max(copies), 0) AS max_copies,
    coalesce(sum(cents * (copies - 1)), 0) / 100 AS excess_amount
FROM (SELECT unnest(['patients', 'payers', 'encounters', 'conditions', 'claims_transactions']) AS table_name)
LEFT JOIN groups USING (table_name)
GROUP BY table_name
