-- uses: line_rows
SELECT
    posted_at::DATE AS posting_day,
    count(*) FILTER (type = 'CHARGE') AS charge_lines,
    sum(charged) / 100 AS total_charged,
    coalesce(sum(payments), 0) / 100 AS total_paid
FROM line_rows
GROUP BY ALL
