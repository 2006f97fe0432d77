-- uses: lines
SELECT
    charge.line_id AS charge_line_id,
    payment.line_id AS payment_line_id,
    charge.amount / 100 AS charged,
    payment.payments / 100 AS paid,
    date_diff('second', charge.posted_at, payment.posted_at) AS lag_seconds
FROM lines AS charge
JOIN lines AS payment USING (charge_id)
WHERE charge.type = 'CHARGE' AND payment.type = 'PAYMENT' AND lag_seconds BETWEEN 0 AND 60 * 86400
