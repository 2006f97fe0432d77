-- uses: ranked_patients
SELECT
    1 + 10 * (place - 1) // population AS decile,
    count(*) AS patients,
    sum(cost) / 100 AS total_cost,
    min(cost) / 100 AS min_cost,
    max(cost) / 100 AS max_cost,
    round(1000 * sum(cost) / nullif(sum(sum(cost)) OVER (), 0))::BIGINT / 10 AS pct_of_total_cost
FROM ranked_patients
GROUP BY decile
