-- uses: priced_lines, visits
WITH sites AS (
    SELECT
        procedure_code,
        encounter_class,
        count(*) AS claim_lines,
        sum(amount) AS amount,
        sum(hundredths) AS hundredths,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
    FROM priced_lines
    JOIN visits USING (encounter_id)
    WHERE encounter_class IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    procedure_code,
    encounter_class,
    claim_lines,
    amount / 100 AS total_charged,
    middle / 100 AS median_price,
    min(middle) OVER code / 100 AS lowest_price,
    (middle - min(middle) OVER code) * hundredths / 10000 AS possible_saving
FROM sites
WINDOW code AS (PARTITION BY procedure_code)
