-- uses: ranked_patients
SELECT
    count(*) AS patients,
    count(*) FILTER (in_cohort) AS cohort_patients,
    100 * cohort_patients // nullif(count(*), 0) AS pct_of_patients,
    round(1000 * sum(cost) FILTER (in_cohort) / nullif(sum(cost), 0)) / 10 AS pct_of_total_cost
FROM ranked_patients
