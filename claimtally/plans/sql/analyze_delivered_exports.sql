-- uses: validate_exports, delivered_tables, delivered_records
WITH exports AS (
    SELECT DISTINCT export_id, loadable FROM validate_exports
), cells AS (
    SELECT export_id, table_name, row_no, unnest(names) AS name, nullif(unnest(fields), '') AS text
    FROM exports
    JOIN delivered_tables USING (export_id)
    JOIN delivered_records USING (file_id)
    WHERE loadable AND row_no > 0
), readings AS (
    SELECT
        *,
        regexp_extract(text, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS prefix,
        if(prefix = '', 0, (try_cast(prefix AS DECIMAL(18, 2))::DECIMAL(38, 2) * 100)::HUGEINT) AS cents
    FROM cells
), loaded AS (
    SELECT export_id, table_name, map(list(name), list(text)) AS text, map(list(name), list(cents)) AS cents
    FROM readings
    GROUP BY export_id, table_name, row_no
), people AS (
    SELECT export_id, text['id'] AS patient, text['gender'] AS gender, text['birthdate'] AS birthdate
    FROM loaded
    WHERE table_name = 'patients'
), insurers AS (
    SELECT export_id, text['id'] AS payer FROM loaded WHERE table_name = 'payers'
), billed AS (
    SELECT export_id, text['patient'] AS patient, text['payer'] AS payer, text['encounterclass'] AS class,
        cents['total_claim_cost'] AS cost, cents['payer_coverage'] AS coverage
    FROM loaded
    WHERE table_name = 'encounters'
), enriched AS (
    SELECT * FROM billed LEFT JOIN people USING (export_id, patient) LEFT JOIN insurers USING (export_id, payer)
), sizes AS (
    SELECT
        export_id,
        count(*) FILTER (table_name = 'patients') AS patients,
        count(*) FILTER (table_name = 'encounters') AS encounters,
        count(*) FILTER (table_name = 'claims_transactions') AS claim_transactions
    FROM exports
    LEFT JOIN loaded USING (export_id)
    WHERE loadable
    GROUP BY export_id
), totals AS (
    SELECT export_id, round(sum(cost) / 100) AS total_cost, round(sum(coverage) / 100) AS covered
    FROM enriched
    GROUP BY export_id
), top_sites AS (
    SELECT export_id, class AS top_class
    FROM enriched
    GROUP BY export_id, class
    QUALIFY row_number() OVER (
        PARTITION BY export_id ORDER BY round(sum(cost) / 100) DESC NULLS LAST, class NULLS FIRST
    ) = 1
), ranked AS (
    SELECT
        export_id,
        coalesce(sum(cost), 0) AS spent,
        row_number() OVER (PARTITION BY export_id ORDER BY spent DESC)
            <= greatest(1, round_even(count(*) OVER (PARTITION BY export_id) / 10, 0)) AS in_cohort
    FROM people
    LEFT JOIN billed USING (export_id, patient)
    GROUP BY export_id, patient, gender, birthdate
), cohorts AS (
    SELECT export_id, round(1000 * sum(spent) FILTER (in_cohort) / nullif(sum(spent), 0)) / 10 AS cohort_pct_of_cost
    FROM ranked
    GROUP BY export_id
), ledgers AS (
    SELECT export_id, sum(if(text['type'] = 'CHARGE', cents['amount'], 0)) AS charged, sum(cents['payments']) AS paid
    FROM loaded
    WHERE table_name = 'claims_transactions'
    GROUP BY export_id
)
SELECT
    export_id, loadable, patients, encounters, claim_transactions, total_cost,
    round_even(100 * covered / nullif(total_cost, 0), 0) AS pct_payer,
    round_even(100 * (total_cost - covered) / nullif(total_cost, 0), 0) AS pct_patient,
    top_class, cohort_pct_of_cost,
    charged / 100 AS total_charged,
    round_even(100 * paid / nullif(charged, 0), 0) AS pct_paid
FROM exports
LEFT JOIN sizes USING (export_id)
LEFT JOIN totals USING (export_id)
LEFT JOIN top_sites USING (export_id)
LEFT JOIN cohorts USING (export_id)
LEFT JOIN ledgers USING (export_id)
