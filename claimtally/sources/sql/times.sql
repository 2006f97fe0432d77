-- The well-formed time texts in the tables, as UTC timestamps.
SELECT raw_text, try_strptime(raw_text, '%Y-%m-%dT%H:%M:%SZ') AS instant
FROM (
    SELECT unnest([start, stop]) AS raw_text FROM encounters
    UNION SELECT unnest([fromdate, todate]) FROM claims_transactions
)
WHERE strftime(instant, '%Y-%m-%dT%H:%M:%SZ') = raw_text AND year(instant) >= 1
