-- uses: visits
WITH totals AS (
    SELECT
        patient_id,
        sum(cost) AS billed,
        sum(cost - coverage) AS owed,
        count(*) FILTER (payer_type = 'Uninsured') AS uninsured_encounters,
        coalesce(sum(cost) FILTER (payer_type = 'Uninsured'), 0) / 100 AS uninsured_cost
    FROM visits
    WHERE patient_id IS NOT NULL AND cost IS NOT NULL AND coverage IS NOT NULL
    GROUP BY ALL
)
SELECT
    patient_id,
    if(uninsured_encounters > 0, 'uninsured', 'high_share') AS segment,
    billed / 100 AS total_cost,
    owed / 100 AS patient_resp,
    uninsured_encounters,
    uninsured_cost
FROM totals
WHERE uninsured_encounters > 0 OR (billed > 0 AND 2 * owed >= billed)
