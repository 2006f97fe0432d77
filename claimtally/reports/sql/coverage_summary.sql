-- uses: enriched_visits
SELECT
    round(sum(cost) / 100) AS total_cost,
    round(sum(coverage) / 100) AS payer_covered,
    round_even(100 * payer_covered / nullif(total_cost, 0), 0) AS pct_payer,
    round_even(100 * (total_cost - payer_covered) / nullif(total_cost, 0), 0) AS pct_patient
FROM enriched_visits
