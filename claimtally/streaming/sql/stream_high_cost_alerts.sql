-- uses: visits
WITH running AS (
    SELECT
        patient_id,
        year(started_at) AS year,
        started_at::DATE AS alert_day,
        sum(cost) OVER (PARTITION BY patient_id, year ORDER BY alert_day) / 100 AS cost_at_alert,
        sum(cost) OVER (PARTITION BY patient_id, year) / 100 AS year_cost
    FROM visits
    WHERE patient_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT *
FROM running
WHERE cost_at_alert >= 25000
QUALIFY row_number() OVER (PARTITION BY patient_id, year ORDER BY alert_day) = 1
