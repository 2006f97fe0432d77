-- uses: lines, visits
WITH charges AS (
    SELECT encounter_id, sum(charged) AS charged
    FROM lines
    WHERE type = 'CHARGE' AND encounter_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    encounter_id,
    CASE
        WHEN visits.encounter_id IS NULL THEN 'no_encounter'
        WHEN charged IS NULL THEN 'no_charges'
        WHEN cost IS NULL THEN 'no_cost'
        ELSE 'differs'
    END AS status,
    cost / 100 AS total_cost,
    charged / 100 AS total_charged,
    (charged - cost) / 100 AS difference
FROM visits
FULL JOIN charges USING (encounter_id)
WHERE (charged = cost) IS NOT TRUE
