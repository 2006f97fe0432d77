-- uses: enriched_visits
SELECT
    payer_name,
    payer_type,
    count(*) AS encounters,
    round(sum(cost) / 100) AS total_cost,
    round(sum(coverage) / 100) AS payer_covered,
    round(sum(cost - coverage) / 100) AS patient_responsibility,
    round(1000 * sum(coverage) / nullif(sum(cost), 0)) / 10 AS pct_covered
FROM enriched_visits
GROUP BY ALL
