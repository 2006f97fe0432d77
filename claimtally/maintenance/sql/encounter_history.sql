-- uses: amounts
WITH states AS (
    SELECT
        id,
        make_timestamp(epoch_us(changed_at)) AS valid_from,
        CASE WHEN change_type IS DISTINCT FROM 'DELETE' THEN [
            coalesce(text, '') FOR text IN
            [patient, payer, encounterclass, total_claim_cost, start, stop, organization, payer_coverage, reasoncode]
        ] END AS visit
    FROM (SELECT * FROM encounters UNION ALL BY NAME SELECT * FROM encounter_changes)
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), transitions AS (
    SELECT * FROM states
    QUALIFY visit IS DISTINCT FROM lag(visit) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *, lead(valid_from) OVER in_time AS valid_to, count(visit) OVER in_time AS version_no
    FROM transitions
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT
    id AS encounter_id,
    version_no,
    valid_from,
    valid_to,
    nullif(visit[1], '') AS patient_id,
    nullif(visit[2], '') AS payer_id,
    nullif(visit[3], '') AS encounter_class,
    cents / 100 AS total_cost
FROM periods
LEFT JOIN amounts ON raw_text = visit[4]
WHERE visit IS NOT NULL
