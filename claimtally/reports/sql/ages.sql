-- Each patient's age by elapsed time.
-- uses: patient_ages
SELECT patient_id, age_elapsed AS age, band_elapsed AS age_band FROM patient_ages
