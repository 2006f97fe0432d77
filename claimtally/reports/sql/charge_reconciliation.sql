-- uses: line_rows
SELECT charge_lines, billed / 100 AS total_charged, paid / 100 AS total_paid,
    round_even(100 * paid / nullif(billed, 0), 0) AS pct_paid
FROM (
    SELECT
        count(*) FILTER (type = 'CHARGE') AS charge_lines,
        sum(if(type = 'CHARGE', amount, 0)) AS billed,
        sum(payments) AS paid
    FROM line_rows
)
