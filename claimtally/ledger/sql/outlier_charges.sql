-- uses: priced_lines
WITH quartiles AS (
    SELECT
        procedure_code,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
    FROM priced_lines
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT line_id, procedure_code, price / 100 AS unit_price, (q3 + 3 * (q3 - q1)) / 100 AS price_limit
FROM priced_lines
JOIN quartiles USING (procedure_code)
WHERE price > q3 + 3 * (q3 - q1)
