-- uses: visits
WITH marked AS (
    SELECT
        *,
        greatest(started_at, stopped_at) AS ended_at,
        started_at - INTERVAL 720 HOUR > max(ended_at) OVER (
            PARTITION BY patient_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS opens
    FROM visits
    WHERE patient_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT
    patient_id,
    episode_no,
    min(started_at) AS episode_start,
    max(ended_at) AS episode_end,
    count(*) AS encounters,
    coalesce(sum(cost), 0) / 100 AS total_cost
FROM (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY started_at) AS episode_no
    FROM marked
)
GROUP BY ALL
