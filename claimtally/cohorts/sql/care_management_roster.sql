-- uses: ranked_patients, visit_rows, condition_rows
SELECT
    patient_id,
    cost / 100 AS total_cost,
    (
        SELECT encounter_class
        FROM visit_rows AS visit
        WHERE visit.patient_id = member.patient_id AND encounter_class IS NOT NULL
        GROUP BY encounter_class
        ORDER BY coalesce(sum(visit.cost), 0) DESC, encounter_class
        LIMIT 1
    ) AS main_class,
    (SELECT max(started_at) FROM visit_rows WHERE patient_id = member.patient_id) AS last_visit,
    (SELECT count(DISTINCT code) FROM condition_rows WHERE patient_id = member.patient_id) AS condition_codes
FROM ranked_patients AS member
WHERE in_cohort
