-- uses: times, dates
WITH people AS (
    SELECT DISTINCT id AS patient_id, birthdate, (SELECT max(nullif(start, '')) FROM encounters) AS as_of
    FROM patients
), ages AS (
    SELECT
        patient_id,
        as_of,
        trunc(date_diff('second', day::TIMESTAMP, instant) / 31557600)::BIGINT AS age_elapsed,
        try_cast(left(as_of, 4) AS BIGINT) - try_cast(left(birthdate, 4) AS BIGINT) AS age_calendar
    FROM people
    LEFT JOIN dates ON dates.raw_text = birthdate
    LEFT JOIN times ON times.raw_text = as_of
), bands (label, below) AS (
    VALUES ('0-17', 18), ('18-34', 35), ('35-49', 50), ('50-64', 65)
)
SELECT
    *,
    coalesce((SELECT min(label) FROM bands WHERE age_elapsed < below), '65+') AS band_elapsed,
    coalesce((SELECT min(label) FROM bands WHERE age_calendar < below), '65+') AS band_calendar
FROM ages
