-- uses: changed_visits, visits
SELECT
    patient_id,
    count(*) FILTER (sign = 1) AS encounters,
    coalesce(sum(cost) FILTER (sign = 1), 0) / 100 AS total_cost,
    sum(sign)::BIGINT AS encounters_change,
    coalesce(sum(sign * cost), 0) / 100 AS cost_change
FROM (SELECT patient_id, cost, -1 AS sign FROM visits UNION ALL SELECT patient, cost, 1 FROM changed_visits)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
