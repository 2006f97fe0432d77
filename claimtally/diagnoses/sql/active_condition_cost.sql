-- uses: visits, condition_rows
SELECT code, count(DISTINCT patient_id) AS patients, count(*) AS encounters, coalesce(sum(cost), 0) / 100 AS total_cost
FROM (
    SELECT DISTINCT code, patient_id, visits.encounter_id, cost
    FROM visits
    JOIN condition_rows USING (patient_id)
    WHERE code IS NOT NULL AND started_at::DATE BETWEEN first_day AND coalesce(last_day, DATE '9999-12-31')
)
GROUP BY code
