-- uses: enriched_visits, by_encounter_class, by_payer, high_cost_patients, cost_by_age_sex
WITH reports (report, by_patient, units) AS (
    SELECT 'by_encounter_class', false, sum(total_cost) FROM by_encounter_class
    UNION ALL SELECT 'by_payer', false, sum(total_cost) FROM by_payer
    UNION ALL SELECT 'high_cost_patients', true, sum(total_cost) FROM high_cost_patients
    UNION ALL SELECT 'cost_by_age_sex', true, sum(total_cost) FROM cost_by_age_sex
), cents AS (
    SELECT
        report,
        100 * coalesce(units, 0)::HUGEINT AS reported,
        (SELECT coalesce(sum(cost), 0) FROM enriched_visits) AS everything,
        if(by_patient, (SELECT coalesce(sum(cost), 0) FROM enriched_visits WHERE NOT registered), 0) AS left_out
    FROM reports
)
SELECT
    report,
    reported / 100 AS reported_cost,
    everything / 100 AS source_cost,
    left_out / 100 AS excluded_cost,
    (reported + left_out - everything) / 100 AS rounding_gap
FROM cents
