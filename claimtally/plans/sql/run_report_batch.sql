-- uses: by_encounter_class, by_payer, top_conditions_by_cost, high_cost_patients, cost_by_age_sex
SELECT
    'by_encounter_class' AS report,
    'encounter_class,encounters,total_cost,avg_cost,payer_covered,patient_responsibility,pct_of_total_cost'
        AS header,
    count(*) AS row_count,
    max(total_cost) AS max_cost
FROM by_encounter_class
UNION ALL
SELECT 'by_payer', 'payer_name,payer_type,encounters,total_cost,payer_covered,patient_responsibility,pct_covered',
    count(*), max(total_cost)
FROM by_payer
UNION ALL
SELECT 'top_conditions_by_cost', 'condition,snomed_code,patients,condition_records,encounter_cost',
    count(*), max(encounter_cost)
FROM top_conditions_by_cost
UNION ALL
SELECT 'high_cost_patients', 'patient_id,gender,age,encounters,total_cost,pct_of_total_cost',
    count(*), max(total_cost)
FROM high_cost_patients
UNION ALL
SELECT 'cost_by_age_sex', 'age_band,gender,patients,total_cost,avg_cost_per_patient', count(*), max(total_cost)
FROM cost_by_age_sex
