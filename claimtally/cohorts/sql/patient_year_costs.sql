-- What each patient cost in each year in which they had a dated visit.
-- uses: visits
SELECT year(started_at) AS year, patient_id, coalesce(sum(cost), 0) AS cost, count(*) OVER (PARTITION BY year) AS size
FROM visits
WHERE patient_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY year, patient_id
