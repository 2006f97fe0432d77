-- uses: lines
SELECT
    line_id,
    patient_id,
    posted_at,
    lines.effect / 100 AS effect,
    sum(lines.effect) OVER (PARTITION BY patient_id ORDER BY posted_at, line_id) / 100 AS balance
FROM lines
WHERE patient_id IS NOT NULL AND posted_at IS NOT NULL
