-- The visits that remain once the winning change to each has been applied. Costs are in cents.
-- uses: amounts
WITH latest AS (
    SELECT *
    FROM (SELECT * FROM encounters UNION ALL BY NAME SELECT * FROM encounter_changes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), remaining AS (
    SELECT
        nullif(COLUMNS(* EXCLUDE (change_id, changed_at, change_type)), ''),
        change_id AS last_change_id,
        make_timestamp(epoch_us(changed_at)) AS changed_at
    FROM latest
    WHERE change_type IS DISTINCT FROM 'DELETE'
)
SELECT remaining.*, cents AS cost FROM remaining LEFT JOIN amounts ON raw_text = total_claim_cost
