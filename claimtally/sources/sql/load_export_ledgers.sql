-- uses: delivered_tables, delivered_records
SELECT
    file_id,
    row_no,
    nullif(fields[list_position(names, 'type')], '') AS type,
    nullif(fields[list_position(names, 'procedurecode')], '') AS procedurecode,
    nullif(fields[list_position(names, 'amount')], '') AS amount,
    nullif(fields[list_position(names, 'payments')], '') AS payments,
    nullif(fields[list_position(names, 'notes')], '') AS notes
FROM delivered_tables
JOIN delivered_records USING (file_id)
WHERE table_name = 'claims_transactions' AND status = 'ok' AND row_no > 0
