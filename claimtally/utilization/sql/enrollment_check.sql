-- uses: visits, span_rows
SELECT
    encounter_id,
    CASE
        WHEN visit.patient_id IS NULL OR started_at IS NULL THEN 'unknown'
        WHEN bool_or(span.payer_id = visit.payer_id) THEN 'enrolled'
        WHEN count(span.patient_id) > 0 THEN 'other_payer'
        ELSE 'not_enrolled'
    END AS status,
    count(DISTINCT span.payer_id) AS covering_payers
FROM visits AS visit
LEFT JOIN span_rows AS span
    ON span.patient_id = visit.patient_id AND started_at::DATE BETWEEN first_day AND last_day
GROUP BY encounter_id, visit.patient_id, started_at
