-- Every conditions row, typed.
-- uses: dates
SELECT
    nullif(patient, '') AS patient_id,
    nullif(encounter, '') AS encounter_id,
    nullif(code, '') AS code,
    nullif(description, '') AS description,
    began.day AS first_day,
    ended.day AS last_day
FROM conditions
LEFT JOIN dates AS began ON began.raw_text = start
LEFT JOIN dates AS ended ON ended.raw_text = stop
