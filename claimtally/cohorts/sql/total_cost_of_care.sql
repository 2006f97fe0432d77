-- uses: visits
WITH used AS (
    SELECT *, year(started_at) AS year FROM visits WHERE patient_id IS NOT NULL AND started_at IS NOT NULL
), usual AS (
    SELECT patient_id, year, organization
    FROM used
    WHERE organization IS NOT NULL AND encounter_class IN ('wellness', 'ambulatory')
    GROUP BY patient_id, year, organization
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, year ORDER BY count(*) DESC, max(started_at) DESC, organization
    ) = 1
)
SELECT
    year,
    usual.organization,
    count(DISTINCT patient_id) AS patients,
    count(*) AS encounters,
    coalesce(sum(cost), 0) / 100 AS total_cost,
    coalesce(sum(if(used.organization = usual.organization, 0, cost)), 0) / 100 AS outside_cost,
    total_cost / patients AS cost_per_patient
FROM used
LEFT JOIN usual USING (patient_id, year)
GROUP BY year, usual.organization
