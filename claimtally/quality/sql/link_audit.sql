WITH links (link, target) AS (
    VALUES
        ('encounters.patient', 'patients'),
        ('encounters.payer', 'payers'),
        ('conditions.patient', 'patients'),
        ('conditions.encounter', 'encounters'),
        ('claims_transactions.patientid', 'patients'),
        ('claims_transactions.appointmentid', 'encounters')
), children (link, id) AS (
    SELECT 'encounters.patient', coalesce(patient, '') FROM encounters
    UNION ALL SELECT 'encounters.payer', coalesce(payer, '') FROM encounters
    UNION ALL SELECT 'conditions.patient', coalesce(patient, '') FROM conditions
    UNION ALL SELECT 'conditions.encounter', coalesce(encounter, '') FROM conditions
    UNION ALL SELECT 'claims_transactions.patientid', coalesce(patientid, '') FROM claims_transactions
    UNION ALL SELECT 'claims_transactions.appointmentid', coalesce(appointmentid, '') FROM claims_transactions
), parents (target, id, copies) AS (
    SELECT 'patients', id, count(*) FROM patients GROUP BY id
    UNION ALL SELECT 'payers', id, count(*) FROM payers GROUP BY id
    UNION ALL SELECT 'encounters', id, count(*) FROM encounters GROUP BY id
)
SELECT
    link,
    count(id) AS child_rows,
    count(*) FILTER (id = '') AS missing_rows,
    count(*) FILTER (id <> '' AND copies IS NULL) AS orphan_rows,
    count(*) FILTER (copies = 1) AS matched_rows,
    count(*) FILTER (copies > 1) AS multiplied_rows,
    count(DISTINCT id) FILTER (id <> '' AND copies IS NULL) AS orphan_keys
FROM links
LEFT JOIN children USING (link)
LEFT JOIN parents USING (target, id)
GROUP BY link
