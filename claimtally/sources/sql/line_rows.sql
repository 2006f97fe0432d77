-- Every ledger row, typed. Amounts are in cents, and units in hundredths.
-- uses: amounts, times
SELECT
    raw.id AS line_id,
    nullif(raw.claimid, '') AS claim_id,
    nullif(raw.chargeid, '') AS charge_id,
    nullif(raw.patientid, '') AS patient_id,
    nullif(raw.appointmentid, '') AS encounter_id,
    nullif(raw.procedurecode, '') AS procedure_code,
    nullif(raw.type, '') AS type,
    nullif(raw.method, '') AS method,
    nullif(raw.notes, '') AS notes,
    served.instant AS served_at,
    posted.instant AS posted_at,
    billed.cents AS amount,
    counted.cents AS units,
    paid.cents AS payments,
    waived.cents AS adjustments,
    if(raw.type = 'CHARGE', coalesce(billed.cents, 0), 0) AS charged,
    charged - coalesce(paid.cents, 0) - coalesce(waived.cents, 0) AS effect
FROM claims_transactions AS raw
LEFT JOIN times AS served ON served.raw_text = raw.fromdate
LEFT JOIN times AS posted ON posted.raw_text = raw.todate
LEFT JOIN amounts AS billed ON billed.raw_text = raw.amount
LEFT JOIN amounts AS counted ON counted.raw_text = raw.units
LEFT JOIN amounts AS paid ON paid.raw_text = raw.payments
LEFT JOIN amounts AS waived ON waived.raw_text = raw.adjustments
