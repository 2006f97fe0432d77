-- uses: lines, visits
SELECT
    payer_name,
    payer_type,
    sum(lines.charged) / 100 AS charged,
    coalesce(sum(payments) FILTER (method = 'ECHECK'), 0) / 100 AS insurer_paid,
    coalesce(sum(payments) FILTER (method IS DISTINCT FROM 'ECHECK'), 0) / 100 AS patient_paid,
    coalesce(sum(adjustments), 0) / 100 AS written_off,
    round(1000 * coalesce(sum(payments), 0) / nullif(sum(lines.charged), 0)) / 10 AS pct_collected
FROM lines
JOIN visits USING (encounter_id)
GROUP BY ALL
