-- uses: stays
SELECT
    stay.encounter_id,
    stay.patient_id,
    later.encounter_id AS readmission_id,
    date_diff('second', stay.stopped_at, later.started_at) // 86400 AS gap_days,
    later.cost / 100 AS readmission_cost
FROM stays AS stay
LEFT JOIN stays AS later
    ON later.patient_id = stay.patient_id
    AND later.started_at > stay.stopped_at
    AND later.started_at <= stay.stopped_at + INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY stay.encounter_id ORDER BY later.started_at, later.encounter_id) = 1
