-- uses: lines
WITH claims AS (
    SELECT
        sum(effect) AS owed,
        (SELECT max(posted_at)::DATE FROM lines) - (min(posted_at) FILTER (type = 'CHARGE'))::DATE AS days
    FROM lines
    WHERE claim_id IS NOT NULL
    GROUP BY claim_id
)
SELECT
    CASE
        WHEN days IS NULL THEN 'unknown'
        WHEN days <= 30 THEN '0-30'
        WHEN days <= 60 THEN '31-60'
        WHEN days <= 90 THEN '61-90'
        WHEN days <= 180 THEN '91-180'
        ELSE '181+'
    END AS age_bucket,
    count(*) AS claims,
    sum(owed) / 100 AS balance
FROM claims
WHERE owed > 0
GROUP BY ALL
