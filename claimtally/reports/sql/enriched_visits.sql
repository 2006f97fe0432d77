-- Every encounters row once per patients row that it matches, or once if there is none.
-- uses: visit_rows
SELECT visit_rows.*, id IS NOT NULL AS registered, nullif(gender, '') AS gender, nullif(birthdate, '') AS birthdate
FROM visit_rows
LEFT JOIN patients ON id = patient_id
