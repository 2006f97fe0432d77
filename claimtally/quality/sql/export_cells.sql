-- Every cell of the five export tables, and for each column one row that is not a cell.
WITH marked AS (
    SELECT 'patients' AS table_name, *
    FROM (SELECT *, true AS is_cell FROM patients UNION ALL BY NAME SELECT false AS is_cell)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'payers', *
    FROM (SELECT *, true AS is_cell FROM payers UNION ALL BY NAME SELECT false AS is_cell)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'encounters', *
    FROM (SELECT *, true AS is_cell FROM encounters UNION ALL BY NAME SELECT false AS is_cell)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'conditions', *
    FROM (SELECT *, true AS is_cell FROM conditions UNION ALL BY NAME SELECT false AS is_cell)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_cell)))
    UNION ALL
    SELECT 'claims_transactions', *
    FROM (SELECT *, true AS is_cell FROM claims_transactions UNION ALL BY NAME SELECT false AS is_cell)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_cell)))
)
SELECT table_name, column_name, is_cell, nullif(value, '') AS value FROM marked
