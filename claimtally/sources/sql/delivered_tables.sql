-- The five files that each export should have, with their cleaned column names and status.
-- uses: delivered_records
WITH required (table_name, needed) AS (
    VALUES
        ('patients', ['id', 'birthdate', 'gender']),
        ('payers', ['id', 'name', 'ownership']),
        ('encounters', ['id', 'start', 'patient', 'payer', 'encounterclass', 'total_claim_cost', 'payer_coverage']),
        ('conditions', ['patient', 'encounter', 'code', 'description']),
        ('claims_transactions', ['type', 'procedurecode', 'amount', 'payments', 'notes'])
), contents AS (
    SELECT
        file_id,
        any_value([lower(regexp_replace(name, '[^\pL\pN_]', '_', 'g')) FOR name IN fields])
            FILTER (row_no = 0) AS names,
        count(fields) < count(*) OR count(DISTINCT len(fields)) > 1 AS has_bad_row,
        count(*) - 1 AS records
    FROM delivered_records
    GROUP BY file_id
)
SELECT exports.export_id, table_name, file_id, names, records, CASE
    WHEN body IS NULL THEN 'missing_file'
    WHEN body = '' THEN 'empty_file'
    WHEN list_unique(names) < len(names) THEN 'name_clash'
    WHEN NOT list_has_all(names, needed) THEN 'missing_column'
    WHEN has_bad_row THEN 'bad_row'
    ELSE 'ok'
END AS status
FROM (SELECT DISTINCT export_id, table_name, needed FROM export_files, required) AS exports
LEFT JOIN export_files AS files ON files.export_id = exports.export_id AND file_name = table_name || '.csv'
LEFT JOIN contents USING (file_id)
