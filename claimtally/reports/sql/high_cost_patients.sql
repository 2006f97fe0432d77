-- uses: costed_patients
SELECT
    patient_id, gender, age, encounters,
    round(cost / 100) AS total_cost,
    round(10000 * cost / nullif(sum(cost) OVER (), 0))::BIGINT / 100 AS pct_of_total_cost
FROM costed_patients
