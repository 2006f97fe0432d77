-- uses: lines
SELECT
    claim_id,
    count(*) AS claim_lines,
    sum(charged) / 100 AS charged,
    coalesce(sum(payments), 0) / 100 AS paid,
    coalesce(sum(adjustments), 0) / 100 AS adjusted,
    sum(effect) / 100 AS balance,
    CASE WHEN balance > 0 THEN 'open' WHEN balance < 0 THEN 'overpaid' ELSE 'settled' END AS status,
    max(posted_at) AS last_posted
FROM lines
WHERE claim_id IS NOT NULL
GROUP BY claim_id
