-- uses: enriched_visits
SELECT
    encounter_class,
    count(*) AS encounters,
    round(sum(cost) / 100) AS total_cost,
    round(sum(cost) / (100 * count(cost))) AS avg_cost,
    round(sum(coverage) / 100) AS payer_covered,
    round(sum(cost - coverage) / 100) AS patient_responsibility,
    round(1000 * sum(cost) / nullif(sum(sum(cost)) OVER (), 0)) / 10 AS pct_of_total_cost
FROM enriched_visits
GROUP BY encounter_class
