-- uses: visits
SELECT
    strftime(started_at, '%Y-%m') AS service_month,
    payer_type,
    count(*) AS encounters,
    coalesce(sum(cost), 0) / 100 AS total_cost,
    coalesce(sum(coverage), 0) / 100 AS payer_covered,
    coalesce(sum(cost - coverage), 0) / 100 AS patient_responsibility
FROM visits
GROUP BY ALL
