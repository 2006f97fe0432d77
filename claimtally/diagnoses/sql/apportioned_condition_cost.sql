-- uses: visits, visit_diagnoses
SELECT code, count(*) AS encounters, sum(cost) / 100 AS full_cost, sum(share) / 100 AS apportioned_cost
FROM (
    SELECT code, cost, cost / count(*) OVER (PARTITION BY encounter_id) AS share
    FROM visits
    LEFT JOIN visit_diagnoses USING (encounter_id)
    WHERE cost IS NOT NULL
)
GROUP BY code
