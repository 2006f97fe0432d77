-- uses: amount_readings
SELECT raw_text, count(*) AS occurrences, strict_cents / 100 AS strict_value, lenient_cents / 100 AS lenient_value
FROM (
    SELECT unnest([total_claim_cost, payer_coverage]) AS raw_text FROM encounters
    UNION ALL SELECT unnest([amount, payments]) FROM claims_transactions
)
JOIN amount_readings USING (raw_text)
GROUP BY ALL
