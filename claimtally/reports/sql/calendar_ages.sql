-- Each patient's age by calendar year.
-- uses: patient_ages
SELECT patient_id, age_calendar AS age, band_calendar AS age_band FROM patient_ages
