-- uses: lenient_amounts as amounts, calendar_ages as ages
-- uses: by_encounter_class, enriched_visits, costed_patients
SELECT 'by_encounter_class' AS report, encounter_class AS label, encounters AS items, total_cost
FROM by_encounter_class
UNION ALL
SELECT 'uninsured_by_year', year_label, count(*), round(sum(cost) / 100)
FROM enriched_visits
WHERE payer_type = 'Uninsured'
GROUP BY year_label
UNION ALL
SELECT 'cost_by_age', age::VARCHAR, count(*), round(sum(cost) / 100)
FROM costed_patients
GROUP BY age
