-- uses: by_encounter_class
SELECT encounter_class, total_cost, pct_of_total_cost
FROM by_encounter_class
ORDER BY total_cost DESC NULLS LAST, encounter_class NULLS FIRST
LIMIT 3
