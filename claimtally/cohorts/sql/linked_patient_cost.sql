-- uses: visits
WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM patients AS a JOIN patients AS b ON a.drivers = b.drivers AND a.drivers <> ''
    UNION
    SELECT a.id, b.id FROM patients AS a JOIN patients AS b ON a.passport = b.passport AND a.passport <> ''
), reached (patient_id, id) AS (
    SELECT id, id FROM patients
    UNION
    SELECT patient_id, other FROM reached JOIN links USING (id)
), records AS (
    SELECT patient_id, person_id, coalesce(sum(cost), 0) AS cost
    FROM (SELECT patient_id, min(id) AS person_id FROM reached GROUP BY ALL)
    LEFT JOIN visits USING (patient_id)
    GROUP BY ALL
)
SELECT
    patient_id,
    person_id,
    count(*) OVER person AS records,
    cost / 100 AS own_cost,
    sum(cost) OVER person / 100 AS person_cost
FROM records
WINDOW person AS (PARTITION BY person_id)
