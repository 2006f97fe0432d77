-- uses: ranked_patients, condition_rows
SELECT
    code,
    count(*) FILTER (in_cohort) AS cohort_patients,
    count(*) FILTER (NOT in_cohort) AS other_patients,
    cohort_patients / (SELECT count(*) FROM ranked_patients WHERE in_cohort) / (count(*) / max(population)) AS lift
FROM (SELECT DISTINCT patient_id, code FROM condition_rows WHERE code IS NOT NULL)
JOIN ranked_patients USING (patient_id)
GROUP BY code
