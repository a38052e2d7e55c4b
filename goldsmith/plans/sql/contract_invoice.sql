-- uses: invoice_financial
SELECT actual_rows, expected_rows, null_invoice_ids, duplicated_invoice_ids, missing_customers, missing_currencies, negative_invoice_totals, negative_invoice_item_totals, negative_paid_amounts, invalid_balance_calculations, invalid_balance_splits, contradictory_balance_flags, invalid_item_flags, invalid_payment_flags, student_invoices, invoices_without_items, invoices_without_payments, invoice_item_mismatches, balanced_invoices, outstanding_invoices, overpaid_invoices, status_balance_mismatches, actual_rows = expected_rows AND null_invoice_ids = 0 AND duplicated_invoice_ids = 0 AND missing_customers = 0 AND missing_currencies = 0 AND negative_invoice_totals = 0 AND negative_invoice_item_totals = 0 AND negative_paid_amounts = 0 AND invalid_balance_calculations = 0 AND invalid_balance_splits = 0 AND contradictory_balance_flags = 0 AND invalid_item_flags = 0 AND invalid_payment_flags = 0 AS is_valid FROM (SELECT CAST(count(*) AS BIGINT) AS actual_rows, (SELECT CAST(count(*) AS BIGINT) FROM invoices) AS expected_rows, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS null_invoice_ids, CAST(count(*) - count(DISTINCT invoice_id) - CASE WHEN count(*) > count(invoice_id) THEN 1 ELSE 0 END AS BIGINT) AS duplicated_invoice_ids, CAST(count(*) FILTER (WHERE coalesce(customer_segment IS NULL, false)) AS BIGINT) AS missing_customers, CAST(count(*) FILTER (WHERE coalesce(currency IS NULL, false)) AS BIGINT) AS missing_currencies, CAST(count(*) FILTER (WHERE coalesce(invoice_total < 0, false)) AS BIGINT) AS negative_invoice_totals, CAST(count(*) FILTER (WHERE coalesce(invoice_item_total < 0, false)) AS BIGINT) AS negative_invoice_item_totals, CAST(count(*) FILTER (WHERE coalesce(paid_amount < 0, false)) AS BIGINT) AS negative_paid_amounts, CAST(count(*) FILTER (WHERE coalesce(abs(balance_amount - (round_even(CAST(invoice_total - paid_amount AS DOUBLE) * 100, 0) / 100 + 0.0)) > 0.01, false)) AS BIGINT) AS invalid_balance_calculations, CAST(count(*) FILTER (WHERE coalesce(outstanding_amount IS DISTINCT FROM (CASE WHEN balance_amount < 0 THEN 0.0 ELSE balance_amount END) OR overpayment_amount IS DISTINCT FROM (CASE WHEN balance_amount > 0 THEN 0.0 ELSE -balance_amount END), false)) AS BIGINT) AS invalid_balance_splits, CAST(count(*) FILTER (WHERE coalesce(is_outstanding AND is_overpaid, false)) AS BIGINT) AS contradictory_balance_flags, CAST(count(*) FILTER (WHERE coalesce(has_invoice_items IS DISTINCT FROM (invoice_item_count > 0), false)) AS BIGINT) AS invalid_item_flags, CAST(count(*) FILTER (WHERE coalesce(has_payments IS DISTINCT FROM (payment_count > 0), false)) AS BIGINT) AS invalid_payment_flags, CAST(count(*) FILTER (WHERE is_student_customer) AS BIGINT) AS student_invoices, CAST(count(*) FILTER (WHERE NOT has_invoice_items) AS BIGINT) AS invoices_without_items, CAST(count(*) FILTER (WHERE NOT has_payments) AS BIGINT) AS invoices_without_payments, CAST(count(*) FILTER (WHERE has_invoice_items AND NOT invoice_items_match_header) AS BIGINT) AS invoice_item_mismatches, CAST(count(*) FILTER (WHERE is_balanced) AS BIGINT) AS balanced_invoices, CAST(count(*) FILTER (WHERE is_outstanding) AS BIGINT) AS outstanding_invoices, CAST(count(*) FILTER (WHERE is_overpaid) AS BIGINT) AS overpaid_invoices, CAST(count(*) FILTER (WHERE NOT payment_status_matches_balance) AS BIGINT) AS status_balance_mismatches FROM invoice_financial)
