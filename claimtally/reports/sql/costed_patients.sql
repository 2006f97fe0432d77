-- Each patient, with the visits and cents of all pairs of their patients and encounters rows.
-- uses: visit_rows, ages
SELECT
    ages.*,
    nullif(gender, '') AS gender,
    nullif(county, '') AS county,
    count(encounter_id) AS encounters,
    coalesce(sum(cost), 0) AS cost
FROM patients
JOIN ages ON ages.patient_id = id
LEFT JOIN visit_rows ON visit_rows.patient_id = id
GROUP BY ALL
