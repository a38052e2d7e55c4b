-- uses: silver_invoices, invoice_item_aggregates, payment_aggregates
SELECT invoice_id, customer_id, student_id, customer_segment, customer_country, issued_at, due_at, invoice_status,
       currency, invoice_total, invoice_item_count, invoice_item_total, invoice_item_difference, payment_count,
       paid_amount, first_payment_at, last_payment_at, balance_amount,
       CASE WHEN balance_amount < 0 THEN 0.0 ELSE balance_amount END + 0.0 AS outstanding_amount,
       CASE WHEN -balance_amount < 0 THEN 0.0 ELSE -balance_amount END + 0.0 AS overpayment_amount,
       invoice_item_count > 0 AS has_invoice_items, payment_count > 0 AS has_payments,
       student_id IS NOT NULL AS is_student_customer,
       invoice_item_count > 0 AND coalesce(abs(invoice_item_difference) <= 0.01, false) AS invoice_items_match_header,
       coalesce(abs(balance_amount) <= 0.01, false) AS is_balanced,
       coalesce(balance_amount > 0.01, false) AS is_outstanding,
       coalesce(-balance_amount > 0.01, false) AS is_overpaid,
       coalesce((invoice_status = 'paid' AND NOT coalesce(balance_amount > 0.01, false))
                OR (invoice_status IN ('pending', 'overdue') AND coalesce(balance_amount > 0.01, false)), false)
         AS payment_status_matches_balance
FROM (
  SELECT i.invoice_id, i.customer_id, cu.external_ref AS student_id, cu.segment AS customer_segment,
         cu.country AS customer_country, i.issued_at, i.due_at, i.status AS invoice_status, i.currency,
         (round_even(CAST(i.total AS DOUBLE) * 100, 0) / 100 + 0.0) AS invoice_total,
         CAST(coalesce(a.invoice_item_count, 0) AS BIGINT) AS invoice_item_count,
         coalesce(a.invoice_item_total, 0.0) AS invoice_item_total,
         (round_even(CAST(coalesce(a.invoice_item_total, 0.0) - (round_even(CAST(i.total AS DOUBLE) * 100, 0) / 100 + 0.0) AS DOUBLE) * 100, 0) / 100 + 0.0) AS invoice_item_difference,
         CAST(coalesce(p.payment_count, 0) AS BIGINT) AS payment_count,
         coalesce(p.paid_amount, 0.0) AS paid_amount, p.first_payment_at, p.last_payment_at,
         (round_even(CAST((round_even(CAST(i.total AS DOUBLE) * 100, 0) / 100 + 0.0) - coalesce(p.paid_amount, 0.0) AS DOUBLE) * 100, 0) / 100 + 0.0) AS balance_amount
  FROM silver_invoices i
  LEFT JOIN invoice_item_aggregates a ON i.invoice_id = a.invoice_id
  LEFT JOIN payment_aggregates p ON i.invoice_id = p.invoice_id
  LEFT JOIN customers cu ON i.customer_id = cu.customer_id
)
