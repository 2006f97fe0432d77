-- uses: visits
SELECT
    encounter_id,
    concat_ws(
        ',',
        if(started_at IS NULL, 'bad_start', NULL),
        if(cost IS NULL, 'bad_cost', NULL),
        if(coverage IS NULL, 'bad_coverage', NULL),
        if(known_patient, NULL, 'unknown_patient'),
        if(known_payer, NULL, 'unknown_payer')
    ) AS reasons,
    cost / 100 AS total_cost
FROM (
    SELECT
        *,
        patient_id IN (SELECT id FROM patients) AS known_patient,
        payer_id IN (SELECT id FROM payers) AS known_payer
    FROM visits
)
WHERE reasons <> ''
