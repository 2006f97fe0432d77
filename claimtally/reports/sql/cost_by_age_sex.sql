-- uses: costed_patients
SELECT
    age_band,
    gender,
    count(*) AS patients,
    round(sum(cost) / 100) AS total_cost,
    round(sum(cost) / (100 * count(*))) AS avg_cost_per_patient
FROM costed_patients
GROUP BY ALL
