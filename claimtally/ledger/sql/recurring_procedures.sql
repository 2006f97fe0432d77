-- uses: lines
WITH days AS (
    SELECT patient_id, procedure_code, served_at::DATE AS day, count(*) AS billed, sum(charged) AS charged
    FROM lines
    WHERE type = 'CHARGE' AND patient_id IS NOT NULL AND procedure_code IS NOT NULL AND served_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    patient_id,
    procedure_code,
    count(*) AS service_days,
    min(day) AS first_day,
    max(day) AS last_day,
    median(gap) AS median_gap_days,
    sum(billed)::BIGINT AS claim_lines,
    sum(charged) / 100 AS total_charged
FROM (SELECT *, day - lag(day) OVER (PARTITION BY patient_id, procedure_code ORDER BY day) AS gap FROM days)
GROUP BY ALL
HAVING count(*) >= 6
