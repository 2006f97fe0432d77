-- uses: priced_lines
SELECT
    min(line_id) AS first_line_id,
    encounter_id AS appointment_id,
    procedure_code,
    priced_lines.amount / 100 AS amount,
    count(*) AS claim_lines,
    priced_lines.amount * (count(*) - 1) / 100 AS excess_amount
FROM priced_lines
WHERE encounter_id IS NOT NULL
GROUP BY encounter_id, procedure_code, priced_lines.amount
HAVING count(*) > 1
