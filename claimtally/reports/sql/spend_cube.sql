-- uses: enriched_visits
SELECT
    grouping(year_label, encounter_class, payer_type) AS level,
    year_label AS year,
    encounter_class,
    payer_type,
    count(*) AS encounters,
    count(DISTINCT patient_id) AS patients,
    sum(cost) / 100 AS total_cost,
    sum(coverage) / 100 AS payer_covered
FROM enriched_visits
GROUP BY CUBE (year_label, encounter_class, payer_type)
HAVING count(*) > 0
