-- uses: lenient_amounts as amounts
-- uses: dataset_counts, coverage_summary, top_sites_of_care, cost_concentration, charge_reconciliation
SELECT 'top_sites_of_care' AS finding, measure, encounter_class AS subject, value
FROM top_sites_of_care UNPIVOT INCLUDE NULLS (value FOR measure IN (total_cost, pct_of_total_cost))
UNION ALL
SELECT 'dataset_counts', measure, NULL, value
FROM dataset_counts UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'coverage_summary', measure, NULL, value
FROM coverage_summary UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'cost_concentration', measure, NULL, value
FROM cost_concentration UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'charge_reconciliation', measure, NULL, value
FROM charge_reconciliation UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
