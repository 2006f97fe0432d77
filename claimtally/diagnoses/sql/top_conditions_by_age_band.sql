-- uses: visits, visit_diagnoses, ages
SELECT
    age_band,
    code,
    row_number() OVER (PARTITION BY age_band ORDER BY coalesce(sum(cost), 0) DESC, code) AS cost_rank,
    count(*) AS encounters,
    coalesce(sum(cost), 0) / 100 AS encounter_cost
FROM visits
JOIN visit_diagnoses USING (encounter_id)
JOIN ages USING (patient_id)
GROUP BY age_band, code
QUALIFY cost_rank <= 5
