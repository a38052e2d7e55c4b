-- uses: silver_payments
SELECT invoice_id, CAST(count(*) AS BIGINT) AS payment_count,
       (round_even(CAST(CAST(coalesce(sum(amount_x), 0) AS DOUBLE) AS DOUBLE) * 100, 0) / 100 + 0.0) AS paid_amount,
       min(first_p) AS first_payment_at, max(last_p) AS last_payment_at
FROM (
  SELECT invoice_id, payment_id, max(CAST(amount AS DECIMAL(28,6))) AS amount_x, min(paid_at) AS first_p, max(paid_at) AS last_p
  FROM silver_payments WHERE invoice_id IS NOT NULL GROUP BY invoice_id, payment_id
) GROUP BY invoice_id
