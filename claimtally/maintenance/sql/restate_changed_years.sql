-- uses: changed_visits, visits
WITH touched AS (
    SELECT year_label FROM visits WHERE encounter_id IN (SELECT id FROM encounter_changes)
    UNION SELECT left(start, 4) FROM changed_visits WHERE last_change_id IS NOT NULL
), summary AS (
    SELECT
        left(start, 4) AS year,
        encounterclass AS encounter_class,
        count(*) AS encounters,
        coalesce(sum(cost), 0) / 100 AS total_cost
    FROM changed_visits
    GROUP BY ALL
)
SELECT *, EXISTS (FROM touched WHERE year_label IS NOT DISTINCT FROM summary.year) AS restated FROM summary
