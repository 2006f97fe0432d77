-- Coded charges with a positive amount, and their unit price in cents.
-- uses: lines
SELECT
    line_id,
    encounter_id,
    procedure_code,
    amount,
    if(units > 0, units, 100) AS hundredths,
    (200 * amount + hundredths) // (2 * hundredths) AS price
FROM lines
WHERE type = 'CHARGE' AND procedure_code IS NOT NULL AND amount > 0
