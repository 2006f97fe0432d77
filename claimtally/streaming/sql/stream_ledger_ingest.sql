-- uses: lines
SELECT
    strftime(posted_at, '%Y-%m') AS posting_month,
    type,
    count(*) AS claim_lines,
    coalesce(sum(amount), 0) / 100 AS total_amount,
    coalesce(sum(payments), 0) / 100 AS total_payments
FROM lines
GROUP BY ALL
