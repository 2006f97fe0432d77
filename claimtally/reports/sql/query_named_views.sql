-- uses: enriched_visits, ages
SELECT
    payer_type,
    age_band,
    count(*) AS encounters,
    count(DISTINCT patient_id) AS patients,
    sum(cost) / 100 AS total_cost
FROM enriched_visits
JOIN ages USING (patient_id)
GROUP BY ALL
