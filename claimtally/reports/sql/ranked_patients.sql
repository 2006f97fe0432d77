-- Patients by cost, and whether they are in the costliest tenth.
-- uses: costed_patients
SELECT
    *,
    row_number() OVER (ORDER BY cost DESC, patient_id) AS place,
    count(*) OVER () AS population,
    place <= greatest(1, round_even(population / 10, 0)) AS in_cohort
FROM costed_patients
