-- uses: stays
WITH lengths AS (
    SELECT
        organization,
        cost,
        date_diff('second', started_at, stopped_at) AS seconds,
        avg(seconds) OVER (PARTITION BY reason_code) AS usual_seconds
    FROM stays
)
SELECT
    organization,
    count(*) AS stays,
    sum(seconds) / 86400 AS bed_days,
    sum(usual_seconds) / 86400 AS expected_days,
    bed_days / nullif(expected_days, 0) AS stay_ratio,
    sum(cost) / 100 / nullif(sum(seconds) FILTER (cost IS NOT NULL) / 86400, 0) AS cost_per_day
FROM lengths
GROUP BY organization
