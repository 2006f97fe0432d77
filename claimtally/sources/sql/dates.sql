-- The well-formed date texts in the tables.
SELECT raw_text, try_strptime(raw_text, '%Y-%m-%d')::DATE AS day
FROM (
    SELECT unnest([birthdate, deathdate]) AS raw_text FROM patients
    UNION SELECT unnest([start, stop]) FROM conditions
    UNION SELECT unnest([start_date, end_date]) FROM payer_transitions
)
WHERE strftime(day, '%Y-%m-%d') = raw_text AND year(day) >= 1
