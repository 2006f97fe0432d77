-- uses: visits, condition_rows
WITH RECURSIVE held AS (
    SELECT DISTINCT patient_id, code FROM condition_rows WHERE patient_id IS NOT NULL AND code IS NOT NULL
), grown (patient_id, codes) AS (
    SELECT DISTINCT patient_id, []::VARCHAR[] FROM held
    UNION ALL
    SELECT patient_id, list_append(codes, code)
    FROM grown
    JOIN held USING (patient_id)
    WHERE len(codes) < 4 AND code > coalesce(codes[-1], '')
    QUALIFY 100 * count(*) OVER (PARTITION BY codes, code)
        >= (SELECT greatest(300, count(DISTINCT patient_id)) FROM held)
)
SELECT
    array_to_string(grown.codes, '|') AS codes,
    len(grown.codes) AS set_size,
    count(*) AS patients,
    coalesce(sum(cost), 0) / 100 / count(*) AS avg_cost
FROM grown
LEFT JOIN (SELECT patient_id, sum(cost) AS cost FROM visits GROUP BY ALL) USING (patient_id)
WHERE len(grown.codes) >= 2
GROUP BY grown.codes
