-- uses: costed_patients
SELECT patient_id, gender, age, encounters, cost / 100 AS total_cost FROM costed_patients
