-- Each ledger line once.
-- uses: line_rows
SELECT DISTINCT * FROM line_rows
