-- uses: enriched_visits
SELECT
    encounter_id, patient_id, year_label AS year, encounter_class,
    cost / 100 AS total_cost, coverage / 100 AS payer_coverage, (cost - coverage) / 100 AS patient_resp,
    payer_name, payer_type, gender, birthdate
FROM enriched_visits
