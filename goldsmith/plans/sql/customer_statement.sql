-- uses: silver_invoices, silver_payments
SELECT customer_id, currency, entry_type, entry_id, entry_at, amount,
       CAST(coalesce(sum(CAST(round(amount * 100) AS BIGINT)) OVER (
         PARTITION BY customer_id, currency ORDER BY entry_at NULLS FIRST, entry_type, entry_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) / 100 AS balance
FROM (
  SELECT customer_id, currency, 'invoice' AS entry_type, invoice_id AS entry_id, issued_at AS entry_at,
         round_even(CAST(total AS DOUBLE) * 100, 0) / 100 + 0.0 AS amount
  FROM silver_invoices WHERE customer_id IS NOT NULL AND currency IS NOT NULL
  UNION ALL
  SELECT i.customer_id, i.currency, 'payment', p.payment_id, p.paid_at, round_even(CAST(-p.amount AS DOUBLE) * 100, 0) / 100 + 0.0
  FROM (SELECT DISTINCT * FROM silver_payments) p JOIN silver_invoices i USING (invoice_id)
  WHERE i.customer_id IS NOT NULL AND i.currency IS NOT NULL
)
