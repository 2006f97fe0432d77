-- Every encounters row, typed and with its payer. Amounts are in cents.
-- uses: amounts, times
SELECT
    raw.id AS encounter_id,
    nullif(raw.patient, '') AS patient_id,
    nullif(raw.organization, '') AS organization,
    nullif(raw.encounterclass, '') AS encounter_class,
    nullif(raw.reasoncode, '') AS reason_code,
    nullif(left(raw.start, 4), '') AS year_label,
    started.instant AS started_at,
    stopped.instant AS stopped_at,
    billed.cents AS cost,
    covered.cents AS coverage,
    nullif(raw.payer, '') AS payer_id,
    nullif(payers.name, '') AS payer_name,
    if(payers.name = 'NO_INSURANCE', 'Uninsured', if(ownership = 'GOVERNMENT', 'Government', 'Private'))
        AS payer_type
FROM encounters AS raw
LEFT JOIN times AS started ON started.raw_text = raw.start
LEFT JOIN times AS stopped ON stopped.raw_text = raw.stop
LEFT JOIN amounts AS billed ON billed.raw_text = raw.total_claim_cost
LEFT JOIN amounts AS covered ON covered.raw_text = raw.payer_coverage
LEFT JOIN payers ON payers.id = raw.payer
