-- uses: visits, visit_diagnoses
WITH RECURSIVE members AS (
    SELECT encounter_id, code, cost / 100 AS cost FROM visits JOIN visit_diagnoses USING (encounter_id) WHERE cost > 0
), weights (iteration, code, encounters, weight) AS (
    SELECT 0, code, count(*), 1::DOUBLE FROM members GROUP BY code
    UNION ALL
    SELECT iteration + 1, code, count(*), avg(received)
    FROM (
        SELECT iteration, code, cost * weight / sum(weight) OVER (PARTITION BY encounter_id) AS received
        FROM members
        JOIN weights USING (code)
        WHERE iteration < 10
    )
    GROUP BY iteration, code
)
SELECT code, encounters, weight AS cost_per_visit, weight * encounters AS attributed_cost
FROM weights
WHERE iteration = 10
