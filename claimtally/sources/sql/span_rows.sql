-- Every span of enrollment, typed.
-- uses: dates
SELECT
    nullif(patient, '') AS patient_id,
    nullif(payer, '') AS payer_id,
    began.day AS first_day,
    coalesce(ended.day, DATE '9999-12-31') AS last_day
FROM payer_transitions
LEFT JOIN dates AS began ON began.raw_text = start_date
LEFT JOIN dates AS ended ON ended.raw_text = end_date
