-- uses: visits, span_rows
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(started_at)), max(started_at), INTERVAL 1 MONTH)) AS month
    FROM visits
), members AS (
    SELECT DISTINCT patient_id, payer_id, month
    FROM span_rows
    JOIN months ON month::DATE BETWEEN first_day AND last_day
    WHERE patient_id IS NOT NULL AND payer_id IS NOT NULL
), used AS (
    SELECT patient_id, payer_id, date_trunc('month', started_at) AS month, count(*) AS seen, sum(cost) AS cost
    FROM visits
    GROUP BY ALL
)
SELECT
    payer_id,
    year(month) AS year,
    count(*) AS member_months,
    coalesce(sum(seen), 0)::BIGINT AS encounters,
    coalesce(sum(cost), 0) / 100 AS total_cost,
    total_cost / member_months AS cost_per_member_month,
    12000 * encounters / member_months AS visits_per_1000
FROM members
LEFT JOIN used USING (patient_id, payer_id, month)
GROUP BY payer_id, year
