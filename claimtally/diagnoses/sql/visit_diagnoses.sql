-- Each code once per visit.
-- uses: condition_rows
SELECT DISTINCT encounter_id, code FROM condition_rows WHERE code IS NOT NULL
