-- uses: lines
SELECT
    line_id,
    procedure_code,
    amount / 100 AS amount,
    count(*) OVER (PARTITION BY procedure_code) AS stratum_lines,
    stratum_lines / least(stratum_lines, 5) AS weight
FROM lines
WHERE type = 'CHARGE'
QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY sha256('audit:' || line_id)) <= 5
