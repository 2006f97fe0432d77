-- uses: costed_patients
SELECT
    county,
    count(*) AS patients,
    sum(cost) / 100 AS observed_cost,
    sum(peer_mean) / 100 AS expected_cost,
    observed_cost / nullif(expected_cost, 0) AS cost_ratio
FROM (SELECT *, avg(cost) OVER (PARTITION BY age_band, gender) AS peer_mean FROM costed_patients)
GROUP BY county
