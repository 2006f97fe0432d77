-- Inpatient visits of a named patient that do not end before they start.
-- uses: visits
SELECT * FROM visits WHERE encounter_class = 'inpatient' AND patient_id IS NOT NULL AND stopped_at >= started_at
