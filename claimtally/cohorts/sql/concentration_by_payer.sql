-- uses: visits
WITH members AS (
    SELECT payer_name, payer_type, patient_id, coalesce(sum(cost), 0) AS cost
    FROM visits
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
), flagged AS (
    SELECT *, row_number() OVER (payer ORDER BY cost DESC) <= greatest(1, round_even(size / 10, 0)) AS in_cohort
    FROM (SELECT *, count(*) OVER (PARTITION BY payer_name, payer_type) AS size FROM members)
    WINDOW payer AS (PARTITION BY payer_name, payer_type)
)
SELECT
    payer_name,
    payer_type,
    count(*) AS patients,
    sum(cost) / 100 AS total_cost,
    count(*) FILTER (in_cohort) AS cohort_patients,
    round(1000 * sum(cost) FILTER (in_cohort) / nullif(sum(cost), 0)) / 10 AS pct_of_total_cost
FROM flagged
GROUP BY ALL
