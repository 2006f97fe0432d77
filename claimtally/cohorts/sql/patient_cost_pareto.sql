-- uses: ranked_patients
SELECT
    patient_id,
    cost / 100 AS total_cost,
    place AS cost_rank,
    sum(cost) OVER (ORDER BY place) / 100 AS cumulative_cost,
    100 * sum(cost) OVER (ORDER BY place) / nullif(sum(cost) OVER (), 0) AS cumulative_pct,
    100 * place / population AS pct_of_patients
FROM ranked_patients
