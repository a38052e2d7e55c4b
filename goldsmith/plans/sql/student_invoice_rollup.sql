-- uses: invoice_financial
SELECT student_id, CAST(count(*) AS BIGINT) AS invoice_count, CAST(count(*) FILTER (WHERE invoice_status = 'paid') AS BIGINT) AS paid_invoice_count,
       CAST(count(*) FILTER (WHERE invoice_status = 'pending') AS BIGINT) AS pending_invoice_count, CAST(count(*) FILTER (WHERE invoice_status = 'overdue') AS BIGINT) AS overdue_invoice_count,
       CAST(count(*) FILTER (WHERE is_outstanding) AS BIGINT) AS outstanding_invoice_count, CAST(count(*) FILTER (WHERE is_overpaid) AS BIGINT) AS overpaid_invoice_count,
       CAST(count(*) FILTER (WHERE NOT has_invoice_items) AS BIGINT) AS invoices_without_items, CAST(count(*) FILTER (WHERE NOT has_payments) AS BIGINT) AS invoices_without_payments,
       CAST(count(*) FILTER (WHERE has_invoice_items AND NOT invoice_items_match_header) AS BIGINT) AS invoice_item_mismatch_count,
       CAST(count(*) FILTER (WHERE NOT payment_status_matches_balance) AS BIGINT) AS payment_status_mismatch_count,
       CAST(count(DISTINCT currency) AS BIGINT) AS invoice_currency_count
FROM invoice_financial WHERE student_id IS NOT NULL GROUP BY student_id
