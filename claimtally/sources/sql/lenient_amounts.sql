-- Money texts in cents, by their longest numeric prefix.
-- uses: amount_readings
SELECT raw_text, lenient_cents AS cents FROM amount_readings
