-- uses: delivered_tables
SELECT
    export_id,
    table_name,
    status,
    if(status = 'ok', records, NULL) AS row_count,
    bool_and(status = 'ok') OVER (PARTITION BY export_id) AS loadable
FROM delivered_tables
