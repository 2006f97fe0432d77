-- uses: visits
SELECT
    patient_id,
    max(recent) AS peak_visits,
    first(started_at ORDER BY recent DESC, started_at) AS peak_at,
    count(*) AS emergency_visits,
    coalesce(sum(cost), 0) / 100 AS emergency_cost
FROM (
    SELECT *, count(*) OVER (PARTITION BY patient_id ORDER BY epoch(started_at) RANGE 31535999 PRECEDING) AS recent
    FROM visits
    WHERE encounter_class = 'emergency' AND patient_id IS NOT NULL AND started_at IS NOT NULL
)
GROUP BY patient_id
HAVING peak_visits >= 4
