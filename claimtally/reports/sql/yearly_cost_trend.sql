-- uses: visits
WITH years AS (
    SELECT encounter_class, year(started_at) AS year, count(*) AS visits, coalesce(sum(cost), 0) AS cost
    FROM visits
    WHERE started_at IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT
        later.*,
        later.cost - earlier.cost AS change,
        round((later.visits - earlier.visits) * earlier.cost / earlier.visits)::HUGEINT AS volume
    FROM years AS later
    LEFT JOIN years AS earlier
        ON earlier.year = later.year - 1 AND earlier.encounter_class IS NOT DISTINCT FROM later.encounter_class
)
SELECT
    encounter_class, year, visits AS encounters, cost / 100 AS total_cost,
    change / 100 AS cost_change, volume / 100 AS volume_effect, (change - volume) / 100 AS price_effect
FROM changes
