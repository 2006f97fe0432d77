-- Every money text in the tables, in cents, by the strict and by the lenient rule.
WITH texts AS (
    SELECT unnest([total_claim_cost, payer_coverage]) AS raw_text FROM encounters
    UNION SELECT unnest([amount, units, payments, adjustments]) FROM claims_transactions
    UNION SELECT total_claim_cost FROM encounter_changes
), prefixes AS (
    SELECT raw_text, regexp_extract(raw_text, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS prefix
    FROM texts
    WHERE raw_text <> ''
)
SELECT
    raw_text,
    if(prefix = '', 0, (try_cast(prefix AS DECIMAL(18, 2))::DECIMAL(38, 2) * 100)::HUGEINT) AS lenient_cents,
    if(prefix <> '' AND prefix = rtrim(raw_text, ' '), lenient_cents, NULL) AS strict_cents
FROM prefixes
