-- Money texts in cents, null if malformed.
-- uses: amount_readings
SELECT raw_text, strict_cents AS cents FROM amount_readings
