-- Each visit once.
-- uses: visit_rows
SELECT DISTINCT * FROM visit_rows
