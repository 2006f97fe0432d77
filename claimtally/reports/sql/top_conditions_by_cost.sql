-- uses: condition_rows, enriched_visits
SELECT
    description AS condition,
    code AS snomed_code,
    count(DISTINCT condition_rows.patient_id) AS patients,
    count(*) AS condition_records,
    round(sum(cost) / 100) AS encounter_cost
FROM condition_rows
JOIN enriched_visits USING (encounter_id)
GROUP BY ALL
ORDER BY encounter_cost DESC NULLS LAST, condition NULLS FIRST, snomed_code NULLS FIRST
LIMIT 20
