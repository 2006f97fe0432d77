-- uses: lines
WITH postings AS (
    SELECT
        date_trunc('month', served_at) AS served,
        greatest(date_diff('month', served_at, posted_at), 0) AS lag_months,
        sum(charged) AS charged,
        sum(payments) AS payments
    FROM lines
    WHERE served_at IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY served, lag_months
),
cells AS (
    SELECT
        served,
        unnest(range(greatest(date_diff('month', served, (SELECT max(posted_at) FROM lines)), 0) + 1)) AS lag_months
    FROM (SELECT DISTINCT served FROM postings)
),
steps AS (
    SELECT
        strftime(served, '%Y-%m') AS service_month,
        lag_months,
        sum(charged) OVER (PARTITION BY served) AS billed,
        coalesce(payments, 0) AS received,
        sum(received) OVER (PARTITION BY served ORDER BY lag_months) AS so_far
    FROM cells
    LEFT JOIN postings USING (served, lag_months)
)
SELECT
    service_month,
    lag_months,
    billed / 100 AS month_charged,
    received / 100 AS paid,
    so_far / 100 AS cumulative_paid,
    round(1000 * so_far / nullif(billed, 0)) / 10 AS pct_paid
FROM steps
