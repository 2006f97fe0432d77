-- uses: patient_year_costs
WITH flagged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY year ORDER BY cost DESC, patient_id)
            <= greatest(1, round_even(size / 10, 0)) AS in_cohort
    FROM patient_year_costs
)
SELECT
    this.year,
    this.size AS patients,
    count(*) AS cohort_patients,
    sum(this.cost) / 100 AS cohort_cost,
    count(*) FILTER (later.in_cohort) AS retained,
    coalesce(sum(later.cost), 0) / 100 AS next_year_cost
FROM flagged AS this
LEFT JOIN flagged AS later ON later.patient_id = this.patient_id AND later.year = this.year + 1
WHERE this.in_cohort
GROUP BY ALL
