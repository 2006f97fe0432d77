-- uses: span_rows, visits
WITH insured AS (
    SELECT *
    FROM span_rows
    WHERE first_day <= last_day AND NOT EXISTS (FROM payers WHERE id = payer_id AND name = 'NO_INSURANCE')
), gaps AS (
    SELECT ended.patient_id, ended.last_day + 1 AS first_day, min(later.first_day) - 1 AS last_day
    FROM insured AS ended
    JOIN insured AS later ON later.patient_id = ended.patient_id AND later.last_day > ended.last_day
    GROUP BY ended.patient_id, ended.last_day
)
SELECT
    gaps.*,
    count(encounter_id) AS encounters,
    coalesce(sum(cost), 0) / 100 AS total_cost,
    last_day - first_day + 1 AS gap_days
FROM gaps
LEFT JOIN visits ON visits.patient_id = gaps.patient_id AND started_at::DATE BETWEEN first_day AND last_day
WHERE first_day <= last_day
GROUP BY ALL
