-- uses: line_rows
SELECT procedure_code, max(notes) AS description, count(*) AS claim_lines, round(sum(amount) / 100) AS total_charged
FROM line_rows
WHERE type = 'CHARGE' AND procedure_code IS NOT NULL
GROUP BY ALL
ORDER BY total_charged DESC NULLS LAST, procedure_code
LIMIT 20
