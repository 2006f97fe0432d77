-- uses: lenient_amounts as amounts
-- uses: by_encounter_class, by_payer, top_conditions_by_cost, top_procedures_by_charges, cost_by_age_sex
WITH records (report, record, row_no) AS (
    SELECT 'by_encounter_class', to_json(r),
        row_number() OVER (ORDER BY total_cost DESC NULLS LAST, encounter_class NULLS FIRST)
    FROM by_encounter_class AS r
    UNION ALL
    SELECT 'by_payer', to_json(r),
        row_number() OVER (ORDER BY total_cost DESC NULLS LAST, payer_name NULLS FIRST, payer_type)
    FROM by_payer AS r
    UNION ALL
    SELECT 'top_conditions_by_cost', to_json(r),
        row_number() OVER (ORDER BY encounter_cost DESC NULLS LAST, condition NULLS FIRST, snomed_code NULLS FIRST)
    FROM top_conditions_by_cost AS r
    UNION ALL
    SELECT 'top_procedures_by_charges', to_json(r),
        row_number() OVER (ORDER BY total_charged DESC NULLS LAST, procedure_code)
    FROM top_procedures_by_charges AS r
    UNION ALL
    SELECT 'cost_by_age_sex', to_json(r), row_number() OVER (ORDER BY age_band, gender NULLS FIRST)
    FROM cost_by_age_sex AS r
)
SELECT report || '.csv' AS file_name, row_no, column_name, CASE
    WHEN json_type(record, column_name) = 'DOUBLE' THEN (record ->> column_name)::DECIMAL(38, 1)::VARCHAR
    ELSE record ->> column_name
END AS value
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
