SELECT CAST(count(*) AS BIGINT) AS invoices, CAST(count(*) FILTER (WHERE p.invoice_id IS NULL) AS BIGINT) AS without_payments,
       CAST(count(*) FILTER (WHERE abs((round_even(CAST(i.total - coalesce(p.paid, 0.0) AS DOUBLE) * 100, 0) / 100 + 0.0)) <= 0.01) AS BIGINT) AS balanced, CAST(count(*) FILTER (WHERE (round_even(CAST(i.total - coalesce(p.paid, 0.0) AS DOUBLE) * 100, 0) / 100 + 0.0) > 0.01) AS BIGINT) AS outstanding,
       CAST(count(*) FILTER (WHERE (round_even(CAST(i.total - coalesce(p.paid, 0.0) AS DOUBLE) * 100, 0) / 100 + 0.0) > 0) AS BIGINT) AS positive_balance, CAST(count(*) FILTER (WHERE (round_even(CAST(i.total - coalesce(p.paid, 0.0) AS DOUBLE) * 100, 0) / 100 + 0.0) < -0.01) AS BIGINT) AS overpaid
FROM invoices i LEFT JOIN (
  SELECT invoice_id, CAST(coalesce(sum(amount_x), 0) AS DOUBLE) AS paid FROM (
    SELECT invoice_id, payment_id, max(CAST(amount AS DECIMAL(28,6))) AS amount_x FROM payments
    WHERE invoice_id IS NOT NULL GROUP BY invoice_id, payment_id
  ) GROUP BY invoice_id
) p ON i.invoice_id = p.invoice_id
