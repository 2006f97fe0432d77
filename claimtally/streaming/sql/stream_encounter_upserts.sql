-- uses: changed_visits
SELECT
    id AS encounter_id,
    patient AS patient_id,
    encounterclass AS encounter_class,
    cost / 100 AS total_cost,
    changed_at
FROM changed_visits
