-- uses: high_cost_patients
SELECT
    row_number() OVER (ORDER BY ranking.total_cost DESC, patient_id) AS row_no,
    patient_id,
    gender,
    age::VARCHAR AS age,
    encounters::VARCHAR AS encounters,
    ranking.total_cost::HUGEINT || '.0' AS total_cost,
    regexp_replace(pct_of_total_cost::DECIMAL(30, 2)::VARCHAR, '0$', '') AS pct_of_total_cost
FROM high_cost_patients AS ranking
